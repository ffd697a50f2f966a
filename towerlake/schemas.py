"""Table schemas. Column comments are published to the catalog."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_COLUMNS = ("tower_id", "region", "timestamp", "signal_strength", "data_volume_mb")
MEASUREMENT_KEY = ("tower_id", "region", "unix_timestamp")
HOURLY_GRAIN = ("event_date", "event_hour", "region")
DAILY_GRAIN = ("event_date", "region")


def _column(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


def without_comments(schema: StructType) -> StructType:
    """Strip column comments from the schema so they are not repeated in every data file's footer."""
    return StructType([StructField(field.name, field.dataType) for field in schema])


_SOURCE_FILE = _column("_source_file", StringType(), "Upload that delivered the row")
_INGESTED_AT = _column("_ingested_at", TimestampType(), "When the row was landed")
_RUN_DATE = _column(
    "_run_date", StringType(), "Date in the name of the upload, as YYYYMMDD"
)
_DQ_REASON = _column(
    "_dq_reason", StringType(), "Rules the row breaks, comma-separated"
)
_TOWER_ID = _column("tower_id", LongType(), "Reporting tower")
_REGION = _column(
    "region", StringType(), "Where the measurement was taken, without padding"
)
_UNIX_TIMESTAMP = _column(
    "unix_timestamp", LongType(), "Time of the measurement in epoch seconds"
)
_SIGNAL = _column("signal_strength", DoubleType(), "Signal in dBm")
_VOLUME = _column("data_volume_mb", DoubleType(), "Traffic in megabytes")
_IS_VOLUME_ANOMALY = _column(
    "is_volume_anomaly",
    BooleanType(),
    "The volume is an outlier in its upload and region",
)
_EVENT_DATE = _column("event_date", DateType(), "UTC date of the measurement")
_EVENT_HOUR = _column(
    "event_hour", IntegerType(), "UTC hour of the measurement, 0 to 23"
)
_CORRECTION_ID = _column(
    "_correction_id", LongType(), "Correction that supplied the measures, if any"
)
_REPLAYED = _column(
    "_replayed", BooleanType(), "True if the row was recovered from quarantine"
)

_RAW_FIELDS = [
    _column(name, StringType(), f"The {name} field as delivered")
    for name in FEED_COLUMNS
]
_LINEAGE_FIELDS = [_SOURCE_FILE, _INGESTED_AT, _RUN_DATE]
_MEASUREMENT_FIELDS = [_TOWER_ID, _REGION, _UNIX_TIMESTAMP, _SIGNAL, _VOLUME]
_METRIC_FIELDS = [
    _column(
        "total_data_volume_mb",
        DoubleType(),
        "Summed traffic in megabytes, to 2 decimals",
    ),
    _column(
        "avg_signal_strength",
        DoubleType(),
        "Plain mean of the signal in dBm, to 2 decimals",
    ),
    _column("measurement_count", LongType(), "Number of measurements"),
    _column("active_towers", LongType(), "Number of different towers that reported"),
]

BRONZE = StructType(
    [
        *_RAW_FIELDS,
        *_LINEAGE_FIELDS,
        _column("_header", StringType(), "First line of the upload"),
        _column(
            "_extra",
            MapType(StringType(), StringType()),
            "All other fields, by header name",
        ),
    ]
)

QUARANTINE = StructType([*_RAW_FIELDS, *_LINEAGE_FIELDS, _DQ_REASON])

CLEAN_ROWS = StructType(
    [*_MEASUREMENT_FIELDS, _EVENT_DATE, _EVENT_HOUR, *_LINEAGE_FIELDS]
)

VERSION = StructType(
    [_SIGNAL, _VOLUME, _IS_VOLUME_ANOMALY, *_LINEAGE_FIELDS, _CORRECTION_ID, _REPLAYED]
)

REPAIRS = StructType([_TOWER_ID, _REGION, _UNIX_TIMESTAMP, _EVENT_DATE, *VERSION])

SILVER = StructType(
    [
        *_MEASUREMENT_FIELDS,
        _IS_VOLUME_ANOMALY,
        _column("event_ts", TimestampType(), "Time of the measurement"),
        _EVENT_DATE,
        _EVENT_HOUR,
        *_LINEAGE_FIELDS,
        _CORRECTION_ID,
        _REPLAYED,
        _column(
            "_superseded",
            ArrayType(without_comments(VERSION)),
            "Versions this row overrules, strongest first",
        ),
    ]
)

REJECTED_CORRECTIONS = StructType(
    [
        _column("correction_id", LongType(), "Identifier given by the sender"),
        *_MEASUREMENT_FIELDS,
        _column("received_at", TimestampType(), "When the correction came in"),
        _DQ_REASON,
        _column("delivery", StringType(), "Name of the batch of corrections"),
    ]
)

HOURLY = StructType([_EVENT_DATE, _EVENT_HOUR, _REGION, *_METRIC_FIELDS])

DAILY = StructType(
    [
        _EVENT_DATE,
        _REGION,
        *_METRIC_FIELDS,
        _column(
            "anomalous_measurements",
            LongType(),
            "Number of measurements with an outlying volume",
        ),
    ]
)

DAILY_HISTORY = StructType(
    [
        _EVENT_DATE,
        _REGION,
        _column(
            "version_number", IntegerType(), "Counts from 1 for each date and region"
        ),
        _column(
            "valid_from", TimestampType(), "Time of the load that brought this version"
        ),
        _column(
            "valid_to",
            TimestampType(),
            "Start of the next version; null for the current one",
        ),
        *(field for field in DAILY if field.name not in DAILY_GRAIN),
    ]
)

NOTICES = StructType(
    [
        _column("file_name", StringType(), "The refused upload"),
        _column("run_date", DateType(), "Date in its name; null if it is misnamed"),
        _column("cause", StringType(), "misnamed, empty, schema_failed or gate_failed"),
        _column(
            "missing_columns",
            StringType(),
            "Required columns that its header lacks, comma-separated",
        ),
        _column("total_rows", LongType(), "Its rows, if too many were rejected"),
        _column("rejected_rows", LongType(), "Those of them that break a rule"),
        _column(
            "threshold", DoubleType(), "The share of rejected rows that was allowed"
        ),
        _column("message", StringType(), "The error that its run fails with"),
        _column("notice_id", StringType(), "Digest of the file name"),
    ]
)
