"""Raw JSON prediction requests: parsing with serving defaults, validation and quarantine.

Bodies are parsed once per row into Spark's VARIANT type (``try_parse_json``), which
keeps JSON types, so an absent key, an explicit ``null``, the number ``35``, the
number ``35.0`` and the string ``"35"`` stay distinguishable. All checks are
built-in expressions evaluated in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.spec import CENSUS, REQUEST_BOUNDS, REQUEST_DEFAULTS, REQUEST_FIELDS

INT_FIELDS = tuple(f for f in REQUEST_FIELDS if f in CENSUS.numeric)
_INT_MIN, _INT_MAX = -2147483648, 2147483647
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _parse_field(v: Column, name: str) -> tuple[Column, Column, Column]:
    """(value, is_absent, is_bad) of one field; explicit null gives (null, false, false)."""
    raw = _field(v, name)
    kind = F.schema_of_variant(raw)
    absent = raw.isNull()
    if name in INT_FIELDS:
        d = F.try_variant_get(raw, "$", "double")
        number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
        integral = number & (d == F.floor(d)) & (d >= _INT_MIN) & (d <= _INT_MAX)
        s = F.try_variant_get(raw, "$", "string")
        digits = (kind == "STRING") & s.rlike(r"\A[+-]?[0-9]+\z")
        value = (F.when(integral, d.cast("int"))
                 .when(digits, s.try_cast("int")))
    else:
        value = F.when(kind == "STRING", F.try_variant_get(raw, "$", "string"))
    bad = ~absent & ~F.is_variant_null(raw) & value.isNull()
    return value, absent, bad


def parsed_fields(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_obj`` (body is a JSON object) and per field ``f``, ``f__absent``, ``f__bad``."""
    # JSON objects may repeat a key; the last value counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = requests.withColumn("_v", F.try_parse_json(F.col(body)))
    cols = {"_obj": F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))}
    for f in REQUEST_FIELDS:
        value, absent, bad = _parse_field(F.col("_v"), f)
        cols[f] = value
        cols[f"{f}__absent"] = absent
        cols[f"{f}__bad"] = bad
    # Filters don't move below a generator, where they would parse the body anew for each use of a field.
    return staged.withColumns(cols).select(*requests.columns, F.inline(F.array(F.struct(*cols))))


def with_defaults(df: DataFrame) -> DataFrame:
    """Fill absent optional fields with the serving defaults; explicit nulls stay null."""
    filled = {}
    for f in REQUEST_FIELDS:
        if f in REQUEST_DEFAULTS:
            filled[f] = F.when(F.col(f"{f}__absent"), F.lit(REQUEST_DEFAULTS[f])).otherwise(F.col(f))
    return df.withColumns(filled).withColumns(
        {f: F.col(f).cast("int") if f in INT_FIELDS else F.col(f) for f in REQUEST_FIELDS})


def bad_fields(df: DataFrame) -> Column:
    """Sorted names of fields whose value has the wrong JSON type."""
    return F.array_sort(F.array_compact(F.array(
        *[F.when(F.col(f"{f}__bad"), F.lit(f)) for f in REQUEST_FIELDS])))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Typed feature rows for every request whose body is a JSON object, defaults applied."""
    p = with_defaults(parsed_fields(requests))
    return p.where("_obj").select("request_id", "received_at", "endpoint", *REQUEST_FIELDS,
                                  bad_fields(p).alias("bad_fields"))


def _reasons() -> Column:
    """Reasons in field order: missing (age only), wrong type, explicit null, out of bounds."""
    out = []
    for f in REQUEST_FIELDS:
        value = F.col(f)
        lo, hi = REQUEST_BOUNDS.get(f, (None, None))
        out_of_range = F.lit(False)
        if lo is not None:
            out_of_range = out_of_range | (value < F.lit(lo))
        if hi is not None:
            out_of_range = out_of_range | (value > F.lit(hi))
        chain = F.when(F.col(f"{f}__absent") & F.lit(f not in REQUEST_DEFAULTS), F.lit(f"{f}_missing"))
        chain = chain.when(F.col(f"{f}__bad"), F.lit(f"{f}_type"))
        chain = chain.when(value.isNull(), F.lit(f"{f}_null"))
        chain = chain.when(out_of_range, F.lit(f"{f}_range"))
        out.append(chain)
    return F.array_compact(F.array(*out))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request with ``accepted``, ``reasons`` and its parsed, defaulted fields.

    A body that is null, not JSON or not an object gets the single reason 'malformed'.
    """
    p = with_defaults(parsed_fields(requests))
    reasons = F.when(~F.col("_obj"), F.array(F.lit("malformed"))).otherwise(_reasons())
    return p.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def quarantine_requests(requests: DataFrame) -> DataFrame:
    """(request_id, received_at, endpoint, accepted, reasons) for every request row."""
    return validate_requests(requests).select("request_id", "received_at", "endpoint", "accepted", "reasons")


def first_delivery(requests: DataFrame) -> DataFrame:
    """Each request id once: the delivery with the earliest received_at.

    Deliveries and retries repeat the body, so any earliest copy serves. ``min`` of a
    struct led by the time combines map-side, so a hot id never lands on one task whole.
    """
    first = F.min(F.struct("received_at", "endpoint", "body"))
    return requests.groupBy("request_id").agg(first.alias("_f")).select(
        "request_id", "_f.received_at", "_f.endpoint", "_f.body")
