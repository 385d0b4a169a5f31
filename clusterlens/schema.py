"""Column dictionary of network-connection records.

The 41 connection features in dictionary order, with the Spark types the
archive stores them as. The order matters: it fixes the slot order of every
feature vector built by :mod:`clusterlens.operators.features`.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 connection features of the dictionary, in dictionary order, with
# their storage types. protocol_type, service and flag are the only text
# features; every other one is numeric.
FEATURE_TYPES: list[tuple[str, str]] = [
    ("duration", "int"),
    ("protocol_type", "string"),
    ("service", "string"),
    ("flag", "string"),
    ("src_bytes", "bigint"),
    ("dst_bytes", "bigint"),
    ("land", "int"),
    ("wrong_fragment", "int"),
    ("urgent", "int"),
    ("hot", "int"),
    ("num_failed_logins", "int"),
    ("logged_in", "int"),
    ("num_compromised", "int"),
    ("root_shell", "int"),
    ("su_attempted", "int"),
    ("num_root", "int"),
    ("num_file_creations", "int"),
    ("num_shells", "int"),
    ("num_access_files", "int"),
    ("num_outbound_cmds", "int"),
    ("is_host_login", "int"),
    ("is_guest_login", "int"),
    ("count", "int"),
    ("srv_count", "int"),
    ("serror_rate", "double"),
    ("srv_serror_rate", "double"),
    ("rerror_rate", "double"),
    ("srv_rerror_rate", "double"),
    ("same_srv_rate", "double"),
    ("diff_srv_rate", "double"),
    ("srv_diff_host_rate", "double"),
    ("dst_host_count", "int"),
    ("dst_host_srv_count", "int"),
    ("dst_host_same_srv_rate", "double"),
    ("dst_host_diff_srv_rate", "double"),
    ("dst_host_same_src_port_rate", "double"),
    ("dst_host_srv_diff_host_rate", "double"),
    ("dst_host_serror_rate", "double"),
    ("dst_host_srv_serror_rate", "double"),
    ("dst_host_rerror_rate", "double"),
    ("dst_host_srv_rerror_rate", "double"),
]

FEATURES: list[str] = [name for name, _ in FEATURE_TYPES]
CATEGORICAL: list[str] = [name for name, kind in FEATURE_TYPES if kind == "string"]
NUMERIC: list[str] = [name for name, kind in FEATURE_TYPES if kind != "string"]

# Flags that may only hold 0 or 1.
BINARY_FLAGS: list[str] = ["land", "logged_in", "is_host_login", "is_guest_login"]
# Rates, which lie in [0, 1].
RATES: list[str] = [name for name, kind in FEATURE_TYPES if kind == "double"]

# Keys and context columns carried next to the features in the archive.
ID = "conn_id"
LABEL = "label"

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def feature_struct(with_label: bool = True) -> T.StructType:
    """The declared schema of a connection line: 41 features, then the label."""
    fields = [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in FEATURE_TYPES]
    if with_label:
        fields.append(T.StructField(LABEL, T.StringType(), True))
    return T.StructType(fields)
