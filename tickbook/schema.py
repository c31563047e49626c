"""Schemas and keys for the tick table and its derived tables.

A *tick* is a (fund, time) pair, an *option* is one listed contract, a *quote* is an option at a
tick, and a *curve* is the set of a tick's quotes that differ only in strike. The table has no
unique key: retries and corrections can produce multiple rows per quote.
"""

from pyspark.sql.types import (
    DateType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TICK_KEY = ("fund", "time")
EXPIRY_KEY = ("fund", "expiry_date", "expiry_time", "expiry_cycle")
OPTION_KEY = (*EXPIRY_KEY, "contract_type", "option_kind", "strike")
TICK_EXPIRY_KEY = ("time", *EXPIRY_KEY)
CURVE_KEY = (*TICK_EXPIRY_KEY, "contract_type", "option_kind")
QUOTE_KEY = ("time", *OPTION_KEY)

# The 32-bit float measures of a quote, in table column order.
MEASURES = (
    "price",
    "volatility",
    "delta",
    "skew_delta",
    "gamma",
    "skew_gamma",
    "theta",
    "additional_event_variance",
    "forward",
    "base_price",
    "rho",
    "moving_skew",
    "moving_smile",
    "underlying_delta",
    "underlying_skew_delta",
    "vega",
    "tw_vega",
    "time_to_expiry",
    "vola_time_to_expiry",
    "strike_moneyness",
    "base_volatility",
    "basevol_moneyness",
    "market_width",
    "vanna",
    "charm",
    "price_error",
    "vola_error",
)

# Measures defined per tick and expiry rather than per option.
EXPIRY_MEASURES = (
    "additional_event_variance",
    "forward",
    "base_price",
    "rho",
    "time_to_expiry",
    "vola_time_to_expiry",
    "base_volatility",
)

TICK_COLUMNS = (*QUOTE_KEY, *MEASURES)

TICK_SCHEMA = StructType(
    [
        StructField("time", TimestampType()),
        StructField("fund", StringType()),
        StructField("expiry_date", DateType()),
        StructField("expiry_time", StringType()),
        StructField("expiry_cycle", StringType()),
        StructField("contract_type", StringType()),
        StructField("option_kind", StringType()),
        StructField("strike", FloatType()),
        *(StructField(name, FloatType()) for name in MEASURES),
    ]
)

BAR_SCHEMA = StructType(
    [
        StructField("fund", StringType()),
        StructField("bucket", TimestampType()),
        StructField("open_time", TimestampType()),
        StructField("open", FloatType()),
        StructField("close_time", TimestampType()),
        StructField("close", FloatType()),
        StructField("observations", LongType()),
        StructField("high", FloatType()),
        StructField("low", FloatType()),
    ]
)

OPENING_SCHEMA = StructType([BAR_SCHEMA["bucket"], *TICK_SCHEMA])

EXPIRY_SCHEMA = StructType(
    [TICK_SCHEMA[name] for name in (*TICK_EXPIRY_KEY, *EXPIRY_MEASURES)]
)

# A feed row is a tick row plus delivery metadata. Redelivered rows are exact duplicates.
FEED_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("sent_at", TimestampType()),
        *TICK_SCHEMA,
    ]
)
