"""The wire format of a reading and the schemas of the tables that store it.

A *layout* is a ``StructType`` that also defines table constraints: ``nullable=False`` means NOT NULL, and varchar
lengths and decimal precisions are limits that :mod:`airsift.operators.constraints` enforces before any write.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

MAX_NAME_LENGTH = 100

# The JSON keys and CSV headers of a reading, in wire order, mapped to their data types in the raw table.
# TEMPRATURE and Lattitude are misspelt in the sensor payloads.
WIRE_KEYS = {
    "NAME": VarcharType(MAX_NAME_LENGTH),
    "HUMIDITY": DecimalType(5, 2),
    "LIGHT": DecimalType(10, 2),
    "NO_MAX": DecimalType(8, 2),
    "NO_MIN": DecimalType(8, 2),
    "NO2_MAX": DecimalType(8, 2),
    "NO2_MIN": DecimalType(8, 2),
    "OZONE_MAX": DecimalType(8, 2),
    "OZONE_MIN": DecimalType(8, 2),
    "PM10_MAX": DecimalType(8, 2),
    "PM10_MIN": DecimalType(8, 2),
    "PM2_MAX": DecimalType(8, 2),
    "PM2_MIN": DecimalType(8, 2),
    "SO2_MAX": DecimalType(8, 2),
    "SO2_MIN": DecimalType(8, 2),
    "CO_MAX": DecimalType(8, 2),
    "CO_MIN": DecimalType(8, 2),
    "CO2_MAX": DecimalType(10, 2),
    "CO2_MIN": DecimalType(10, 2),
    "TEMPRATURE_MAX": DecimalType(5, 2),
    "TEMPRATURE_MIN": DecimalType(5, 2),
    "SOUND": DecimalType(8, 2),
    "UV_MAX": DecimalType(8, 2),
    "UV_MIN": DecimalType(8, 2),
    "AIR_PRESSURE": DecimalType(8, 2),
    "LASTUPDATEDATETIME": TimestampNTZType(),
    "Lattitude": DecimalType(10, 7),
    "Longitude": DecimalType(10, 7),
}
NAME_KEY = "NAME"
TIME_KEY = "LASTUPDATEDATETIME"
TEXT_KEYS = (NAME_KEY, TIME_KEY)
NUMBER_KEYS = tuple(key for key in WIRE_KEYS if key not in TEXT_KEYS)

COLUMN_BY_WIRE_KEY = {
    key: "station_name" if key == NAME_KEY else key.lower() for key in WIRE_KEYS
}
READING_COLUMNS = tuple(COLUMN_BY_WIRE_KEY.values())
NUMBER_COLUMNS = tuple(COLUMN_BY_WIRE_KEY[key] for key in NUMBER_KEYS)

# Sensors that report a range as a _max and a _min column, and sensors that report a single value.
PAIRED_SENSORS = tuple(
    column.removesuffix("_max") for column in NUMBER_COLUMNS if column.endswith("_max")
)
SINGLE_SENSORS = ("humidity", "light", "sound", "air_pressure")

# The (max, min) columns for each sensor. Single-value sensors use the same column for both bounds.
SENSOR_RANGE_COLUMNS = {
    **{sensor: (f"{sensor}_max", f"{sensor}_min") for sensor in PAIRED_SENSORS},
    **{sensor: (sensor, sensor) for sensor in SINGLE_SENSORS},
}

POLLUTANTS = ("pm2", "pm10", "no2", "so2", "co")
MEASURES = (*POLLUTANTS, "temperature", "humidity", "air_pressure")

RAW_KEY = ("lastupdatedatetime", "station_name")
CURATED_KEY = ("last_updated_datetime", "station_name")

WIRE_READING_SCHEMA = StructType(
    [
        StructField(column, StringType() if key in TEXT_KEYS else DoubleType())
        for key, column in COLUMN_BY_WIRE_KEY.items()
    ]
)

RAW_READING_SCHEMA = StructType(
    [
        StructField(COLUMN_BY_WIRE_KEY[key], data_type, key != NAME_KEY)
        for key, data_type in WIRE_KEYS.items()
    ]
)

RAW = StructType([StructField("id", LongType(), False), *RAW_READING_SCHEMA])

# The curated table's schema, including storage types and nullability.
CURATED = StructType(
    [
        StructField("last_updated_datetime", TimestampNTZType(), False),
        StructField("station_name", VarcharType(MAX_NAME_LENGTH), False),
        StructField("latitude", DecimalType(10, 7), False),
        StructField("longitude", DecimalType(10, 7), False),
        StructField("pm2", DecimalType(6, 2)),
        StructField("pm10", DecimalType(6, 2)),
        StructField("no2", DecimalType(6, 2)),
        StructField("so2", DecimalType(6, 2)),
        StructField("co", DecimalType(8, 2)),
        StructField("temperature", DecimalType(5, 2)),
        StructField("humidity", DecimalType(5, 2)),
        StructField("air_pressure", DecimalType(7, 2)),
        StructField("air_index", IntegerType()),
    ]
)

REJECT_SCHEMA = StructType(
    [
        StructField("reason", VarcharType(20), False),
        StructField("in_raw", BooleanType(), False),
    ]
)

PAYLOAD_SCHEMA = StructType([StructField("payload", BinaryType())])

# A feeder's committed offsets. ``last_row`` is the next row to send.
FEED_OFFSETS_SCHEMA = StructType(
    [
        StructField("source_id", LongType(), False),
        StructField("last_row", LongType(), False),
        StructField("updated_at", TimestampNTZType()),
    ]
)

# A station's surveyed coordinates. Later corrections have a higher ``fix_id``.
POSITION_FIX_SCHEMA = StructType(
    [
        StructField("fix_id", LongType(), False),
        *(CURATED[name] for name in ("station_name", "latitude", "longitude")),
    ]
)


@dataclass(frozen=True)
class Envelope:
    """The integer metadata columns that describe how a reading was delivered.

    ``batch`` identifies the batch, which is the scope of deduplication and mean imputation. ``arrival`` orders the
    readings within a batch. It is unique within the batch unless ``delivery`` is set, in which case that sequence
    number distinguishes a redelivered line from the original.
    """

    batch: tuple[str, ...]
    arrival: str
    delivery: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [self.arrival, *self.batch, *self.delivery]

    @property
    def order(self) -> str:
        """The SQL ORDER BY column list for readings within a batch."""
        return ", ".join([self.arrival, *self.delivery])

    @property
    def key(self) -> list[str]:
        """The key columns, starting with the one that increases across triggers."""
        return [*self.delivery, *self.batch, self.arrival]

    def around(self, *schemas: StructType) -> StructType:
        """Build a table schema with the envelope columns followed by the fields of the given schemas."""
        envelope_fields = [
            StructField(name, LongType(), False) for name in self.columns
        ]
        return StructType(
            envelope_fields + [field for schema in schemas for field in schema]
        )


TOPIC_ENVELOPE = Envelope(batch=("batch_id",), arrival="msg_offset")
ARCHIVE_ENVELOPE = Envelope(batch=("batch_id",), arrival="row_id")

# Chunks are identified by their start row, because chunk numbers reset to 0 on every feeder run.
FEED_ENVELOPE = Envelope(
    batch=("source_id", "chunk_start"), arrival="row_no", delivery=("delivery",)
)

TOPIC_MESSAGE_SCHEMA = TOPIC_ENVELOPE.around(
    StructType([StructField("broker_time", TimestampNTZType())]), PAYLOAD_SCHEMA
)
FEED_MESSAGE_SCHEMA = FEED_ENVELOPE.around(
    StructType().add("chunk_no", "long").add("broker_time", "timestamp_ntz"),
    PAYLOAD_SCHEMA,
)


def to_dataframe_schema(table_schema: StructType) -> StructType:
    """Convert varchar fields to strings and make all fields nullable, since DataFrames enforce neither constraint."""
    return StructType(
        [
            StructField(
                field.name,
                (
                    StringType()
                    if isinstance(field.dataType, VarcharType)
                    else field.dataType
                ),
            )
            for field in table_schema
        ]
    )
