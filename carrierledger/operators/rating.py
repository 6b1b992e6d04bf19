"""Rating assurance: commitment tiers, re-rating usage from rate cards, auditing applied line
rates, and the version history of rate cards.

Rate cards are keyed by partner, service, destination country, dial prefix,
currency and commitment tier, and hold over [effective_from, effective_to]
(NULL end = open-ended). A longer prefix (+447) refines a shorter one (+44).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierledger.functions.columns import month_start
from carrierledger.functions.enums import TIER_BANDS
from carrierledger.functions.sequencing import DEFAULT_WIDTH, running_total_before
from carrierledger.sources.schemas import MONEY, RATE, UNITS

OPEN_END = "9999-12-31"


def _in_force(on: Column, start: Column, end: Column) -> Column:
    return (start <= on) & (F.coalesce(end, F.lit(OPEN_END).cast(T.DateType())) >= on)


RECORD_COLUMNS = ["record_id", "cdr_date", "partner_id", "service_type", "total_units"]
VOLUME_GROUP = ["partner_id", "service_type", "usage_month"]


def _rated_usage(cdr: DataFrame) -> DataFrame:
    """The usage that counts towards commitments: with a partner, a date and positive units."""
    return cdr.filter(F.col("partner_id").isNotNull() & F.col("cdr_date").isNotNull() & (F.col("total_units") > 0))


def _with_units_before(records: DataFrame, width: int) -> DataFrame:
    """Distinct records with ``units_before``: the month's volume ahead of each, by date, then record_id.

    The running volume is computed block-wise, so one partner's month of
    traffic is never sorted in a single task.
    """
    return running_total_before(
        records,
        group_cols=VOLUME_GROUP,
        coarse_order_cols=["cdr_date"],
        id_col="record_id",
        value_col="total_units",
        out_col="units_before",
        width=width,
    )


def _units_in_band(before: Column, units: Column, lower: int, upper: int | None) -> Column:
    """How much of [before, before + units) lies in a band; zero or less if they do not meet."""
    end = before + units
    return (F.least(end, F.lit(upper)) if upper is not None else end) - F.greatest(before, F.lit(lower))


def tier_slices(cdr: DataFrame, bands=TIER_BANDS, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Usage records split over commitment bands by month-to-date volume.

    Records are distinct record_ids with a partner, a date and positive units.
    Within (partner, service, month), ordered by date then record_id, a record
    covers [units before it, units before it + its units); each band receives
    the overlap.

    Repeated deliveries are identical rows, so ``distinct`` over the needed
    columns removes them: a hash aggregation that collapses copies on the map
    side, even when one record is delivered very many times.
    """
    records = _rated_usage(cdr).select(*RECORD_COLUMNS).distinct().withColumn("usage_month", month_start("cdr_date"))
    slices = F.array(
        *[
            F.struct(
                F.lit(name).alias("commitment_tier"),
                _units_in_band(F.col("units_before"), F.col("total_units"), lower, upper).alias("tier_units"),
            )
            for name, lower, upper in bands
        ]
    )
    return (
        _with_units_before(records, width)
        .withColumn("slice", F.explode(slices))
        .select("*", "slice.commitment_tier", F.col("slice.tier_units").cast(UNITS).alias("tier_units"))
        .drop("slice")
        .filter(F.col("tier_units") > 0)
    )


def commitment_tiers(cdr: DataFrame) -> DataFrame:
    """Per usage record and commitment band: the units falling in that band."""
    return tier_slices(cdr).select("record_id", "commitment_tier", "tier_units")


def band_changes(cdr: DataFrame, bands=TIER_BANDS, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per partner and service, the records whose units reach the upper end of a commitment band.

    There are at most two a month, and with them the bands of all other records
    are known: a record lies in the band that the last change before it opened.
    ``changes`` holds (cdr_date, record_id, units_before, reached), where
    ``reached`` is the highest bound that the record reaches. Months whose volume
    stays below the first bound are left out before anything is ordered; copies
    can only raise that volume, so no month is missed.
    """
    bounds = [upper for _, _, upper in bands if upper is not None]
    usage = _rated_usage(cdr).select(*RECORD_COLUMNS, month_start("cdr_date").alias("usage_month"))
    busy = usage.groupBy(*VOLUME_GROUP).agg(F.sum("total_units").alias("volume")).filter(F.col("volume") >= min(bounds))
    ordered = _with_units_before(usage.join(busy, VOLUME_GROUP, "left_semi").distinct(), width)
    before, end = F.col("units_before"), F.col("units_before") + F.col("total_units")
    reached = F.array_max(F.array(*[F.when((before < bound) & (end >= bound), F.lit(bound)) for bound in bounds]))
    change = F.struct("cdr_date", "record_id", "units_before", "reached")
    return (
        ordered.withColumn("reached", reached)
        .filter(F.col("reached").isNotNull())
        .groupBy("partner_id", "service_type")
        .agg(F.collect_list(change).alias("changes"))
    )


def _preferred_card(tier: str) -> Column:
    """The best of ``cards`` for a tier: cards begin with the fields that order them."""
    return F.array_max(F.filter("cards", lambda card: card["commitment_tier"] == tier))


def rerate_usage(cdr: DataFrame, rate_cards: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Re-price each record's tier slices from the cards in force and compare with its rated amount.

    Candidate cards match partner, service, country, currency and tier exactly
    (an equi-join, so NULLs never match), are in force on the usage day, and
    their prefix starts the record's prefix. Longest prefix wins, then latest
    start, then highest id. expected = sum of slice units x rate, rounded half
    away from zero to 6 decimals; NULL and status NO_RATE when a slice has no
    card; VERSION_MISMATCH when a chosen card's version differs from the
    record's.

    Whole usage rows are shuffled once, to the cards of their key: a handful of
    versions and prefixes, kept as one array beside the changes of band.
    Adaptive execution splits a skewed usage key across tasks. Repeated
    deliveries are removed from the short result rows.
    """
    keys = ["partner_id", "service_type", "destination_country", "currency"]
    # The first three fields are the order of preference (see _preferred_card).
    card = F.struct(
        F.length("destination_prefix").alias("prefix_length"),
        "effective_from",
        "rate_card_id",
        "destination_prefix",
        "effective_to",
        "commitment_tier",
        F.col("rate_per_unit").alias("rate"),
        F.col("rate_version").alias("version"),
    )
    cards = rate_cards.filter(F.col("rate_card_id").isNotNull()).groupBy(*keys).agg(F.collect_list(card).alias("cards"))
    prices = cards.join(band_changes(cdr, width=width), ["partner_id", "service_type"], "left")
    usage = _rated_usage(cdr).select(*RECORD_COLUMNS, *keys[2:], "destination_prefix", "rating_version", "rated_amount")

    position = F.struct("cdr_date", "record_id")
    last_change = F.array_max(F.filter("changes", lambda c: F.struct(c["cdr_date"], c["record_id"]) <= position))
    in_force = F.filter(
        "cards",
        lambda c: _in_force(F.col("cdr_date"), c["effective_from"], c["effective_to"])
        & F.col("destination_prefix").startswith(c["destination_prefix"]),
    )
    priced = usage.join(prices, keys, "left").select(
        "record_id",
        "total_units",
        "rated_amount",
        "rating_version",
        in_force.alias("cards"),
        month_start("cdr_date").alias("usage_month"),
        last_change.alias("change"),
    )
    # Exact for a record that changes the band; for others, the start of their band serves as well.
    change = F.col("change")
    before = (
        F.when(change.isNull() | (month_start(change["cdr_date"]) != F.col("usage_month")), F.lit(0))
        .when(change["record_id"] == F.col("record_id"), change["units_before"])
        .otherwise(change["reached"])
    )
    per_band = []
    for name, lower, upper in TIER_BANDS:
        units = _units_in_band(F.col("units_before"), F.col("total_units"), lower, upper)
        per_band += [
            F.when(units > 0, units.cast(UNITS)).alias(f"{name}_units"),
            _preferred_card(name).alias(f"{name}_card"),
        ]
    chosen_cards = priced.withColumn("units_before", before).select("record_id", "rated_amount", "rating_version", *per_band)
    exact_terms, missing_terms, mismatch_terms = [], [], []
    for name, _, _ in TIER_BANDS:
        units, chosen = F.col(f"{name}_units"), F.col(f"{name}_card")
        present = units.isNotNull()
        # units < 1e14 and rates < 1e10, so each exact product fits decimal(36,14); three such
        # terms add up in decimal(38,14) without Spark dropping a digit.
        product = (units.cast(T.DecimalType(19, 6)) * chosen["rate"]).cast(T.DecimalType(36, 14))
        exact_terms.append(F.coalesce(F.when(present, product), F.lit(0).cast(T.DecimalType(36, 14))))
        missing_terms.append(present & chosen.isNull())
        differs = chosen["version"].isNull() | F.col("rating_version").isNull() | (
            chosen["version"] != F.col("rating_version")
        )
        mismatch_terms.append(present & chosen.isNotNull() & differs)
    exact_sum = reduce(lambda a, b: a + b, exact_terms)
    per_record = chosen_cards.select(
        "record_id",
        "rated_amount",
        F.round(exact_sum, 6).cast(T.DecimalType(38, 6)).alias("priced_amount"),
        F.coalesce(*[F.when(t, F.lit(True)) for t in missing_terms], F.lit(False)).alias("missing_rate"),
        F.coalesce(*[F.when(t, F.lit(True)) for t in mismatch_terms], F.lit(False)).alias("version_mismatch"),
    ).distinct()
    expected = F.when(~F.col("missing_rate"), F.col("priced_amount"))
    return per_record.select(
        "record_id",
        F.col("rated_amount").cast(MONEY),
        expected.alias("expected_amount"),
        (F.col("rated_amount") - expected).cast(T.DecimalType(38, 6)).alias("gap"),
        F.when(F.col("missing_rate"), F.lit("NO_RATE"))
        .when(F.col("version_mismatch"), F.lit("VERSION_MISMATCH"))
        .otherwise(F.lit("RATED"))
        .alias("rerate_status"),
    )


def rate_pieces(rate_cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The card history of each partner and service, cut into pieces during which the same cards are in force.

    Returns the days on which pieces begin, as one sorted ``begins`` array per
    partner and service, and per piece (``begin``) the lowest and highest rate
    of each kind. The arrays are bounded by the days of the history. Days without
    any card in force have no piece.
    """
    key = ["partner_id", "service_type"]
    kinds = {"peak": "peak_rate", "offpeak": "offpeak_rate", "base": "rate_per_unit"}
    bounds = [f(F.col(rate)).alias(f"{kind}_{name}") for kind, rate in kinds.items() for name, f in (("min", F.min), ("max", F.max))]
    intervals = rate_cards.groupBy(*key, "effective_from", "effective_to").agg(*bounds)
    changes = intervals.select(*key, F.explode(F.array("effective_from", F.date_add("effective_to", 1))).alias("day"))
    begins = changes.groupBy(*key).agg(F.array_sort(F.collect_set("day")).alias("begins"))
    in_force = lambda day: _in_force(day, F.col("effective_from"), F.col("effective_to"))
    covered = intervals.join(begins, key).withColumn("begin", F.explode(F.filter("begins", in_force)))
    lowest_highest = [getattr(F, name)(f"{kind}_{name}").alias(f"{kind}_{name}") for kind in kinds for name in ("min", "max")]
    return begins, covered.groupBy(*key, "begin").agg(*lowest_highest)


def line_rate_audit(lines: DataFrame, invoices: DataFrame, rate_cards: DataFrame) -> DataFrame:
    """Test each usage line's applied rate against the min-max of cards in force at its start.

    The rate compared depends on the line's rating basis: peak, off-peak or
    the base rate. A line looks up the one piece of its partner's card history
    that holds its first day, however long that history is.
    """
    begins, pieces = rate_pieces(rate_cards)
    usage_lines = (
        lines.filter(F.col("service_type") != "FEE")
        .select("invoice_line_id", "invoice_id", "service_type", "rating_basis", "usage_start_date", "rate_applied")
        .join(invoices.select("invoice_id", "partner_id"), "invoice_id", "left")
    )
    last_begin = F.array_max(F.filter("begins", lambda day: day <= F.col("usage_start_date")))
    matched = (
        usage_lines.join(begins, ["partner_id", "service_type"], "left")
        .withColumn("begin", last_begin)
        .drop("begins")
        .join(pieces, ["partner_id", "service_type", "begin"], "left")
    )
    basis, applied = F.col("rating_basis"), F.col("rate_applied")
    low, high = (
        F.when(basis == "PEAK", F.col(f"peak_{end}")).when(basis == "OFFPEAK", F.col(f"offpeak_{end}")).otherwise(F.col(f"base_{end}"))
        for end in ("min", "max")
    )
    status = (
        F.when(low.isNull() | applied.isNull(), F.lit("NO_RATE"))
        .when(applied.between(low, high), F.lit("IN_RANGE"))
        .otherwise(F.lit("OUT_OF_RANGE"))
    )
    return matched.select(
        "invoice_line_id",
        "rating_basis",
        applied.cast(RATE).alias("rate_applied"),
        low.cast(RATE).alias("min_rate"),
        high.cast(RATE).alias("max_rate"),
        status.alias("audit_status"),
    )


CARD_KEY = ["partner_id", "service_type", "destination_country", "destination_prefix", "commitment_tier", "currency"]


def rate_version_history(rate_cards: DataFrame) -> DataFrame:
    """Per card, the previous version of the same card key, the rate change and the continuity.

    Continuity compares the start with the latest end of all earlier versions
    (an open end never ends): FIRST, OVERLAP, GAP (more than a day after), or
    CONTIGUOUS. A window per card key holds only that card's versions.
    """
    by_key = Window.partitionBy(*CARD_KEY).orderBy("effective_from", "rate_card_id")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    open_end = F.lit(OPEN_END).cast(T.DateType())
    latest_end = F.max(F.coalesce(F.col("effective_to"), open_end)).over(earlier)
    previous_rate = F.lag("rate_per_unit").over(by_key)
    return rate_cards.select(
        "rate_card_id",
        F.lag("rate_card_id").over(by_key).alias("previous_rate_card_id"),
        previous_rate.cast(RATE).alias("previous_rate"),
        (F.col("rate_per_unit") - previous_rate).cast(T.DecimalType(19, 8)).alias("rate_change"),
        F.when(F.row_number().over(by_key) == 1, F.lit("FIRST"))
        .when(F.col("effective_from") <= latest_end, F.lit("OVERLAP"))
        .when(F.col("effective_from") > F.date_add(latest_end, 1), F.lit("GAP"))
        .otherwise(F.lit("CONTIGUOUS"))
        .alias("continuity"),
    )


# Reference SQL (DuckDB).
_TIER_CTES = """
rec AS (
    SELECT DISTINCT ON (record_id) *
    FROM cdr_aggregates
    WHERE partner_id IS NOT NULL AND cdr_date IS NOT NULL AND total_units > 0
),
ordered AS (
    SELECT *, COALESCE(SUM(total_units) OVER (
                 PARTITION BY partner_id, service_type, date_trunc('month', cdr_date)
                 ORDER BY cdr_date, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM rec
),
bands AS (
    SELECT * FROM (VALUES ('TIER_3_UNDER_500K', 0, 500000), ('TIER_2_500K_1M', 500000, 1000000),
                          ('TIER_1_1M_PLUS', 1000000, NULL)) b(tier, lo, hi)
),
slices AS (
    SELECT o.*, b.tier AS commitment_tier,
           LEAST(before + total_units, COALESCE(hi, before + total_units)) - GREATEST(before, lo) AS tier_units
    FROM ordered o, bands b
    WHERE LEAST(before + total_units, COALESCE(hi, before + total_units)) - GREATEST(before, lo) > 0
)"""

COMMITMENT_TIERS_SQL = (
    "WITH"
    + _TIER_CTES
    + """
SELECT record_id, commitment_tier, CAST(tier_units AS DECIMAL(20,6)) AS tier_units FROM slices
"""
)

RERATE_USAGE_SQL = (
    "WITH"
    + _TIER_CTES
    + """,
chosen AS (
    SELECT s.record_id, s.commitment_tier, s.tier_units, s.rating_version, s.rated_amount,
           r.rate_per_unit, r.rate_version,
           ROW_NUMBER() OVER (PARTITION BY s.record_id, s.commitment_tier
                              ORDER BY length(r.destination_prefix) DESC NULLS LAST,
                                       r.effective_from DESC NULLS LAST, r.rate_card_id DESC NULLS LAST) AS rn
    FROM slices s
    LEFT JOIN rate_cards r
      ON r.partner_id = s.partner_id AND r.service_type = s.service_type
     AND r.destination_country = s.destination_country AND r.currency = s.currency
     AND r.commitment_tier = s.commitment_tier
     AND r.effective_from <= s.cdr_date AND COALESCE(r.effective_to, DATE '9999-12-31') >= s.cdr_date
     AND starts_with(s.destination_prefix, r.destination_prefix)
),
per_record AS (
    SELECT record_id, ANY_VALUE(rated_amount) AS rated_amount,
           BOOL_OR(rate_per_unit IS NULL) AS missing,
           BOOL_OR(rate_per_unit IS NOT NULL AND (rate_version IS NULL OR rating_version IS NULL
                                                  OR rate_version <> rating_version)) AS mismatch,
           SUM(CAST(tier_units AS DECIMAL(19,6)) * rate_per_unit) AS exact_expected
    FROM chosen WHERE rn = 1 GROUP BY record_id
)
SELECT record_id, rated_amount,
       CASE WHEN missing THEN NULL ELSE CAST(ROUND(exact_expected, 6) AS DECIMAL(38,6)) END AS expected_amount,
       CAST(rated_amount - CASE WHEN missing THEN NULL ELSE ROUND(exact_expected, 6) END AS DECIMAL(38,6)) AS gap,
       CASE WHEN missing THEN 'NO_RATE' WHEN mismatch THEN 'VERSION_MISMATCH' ELSE 'RATED' END AS rerate_status
FROM per_record
"""
)

LINE_RATE_AUDIT_SQL = """
WITH l AS (
    SELECT l.invoice_line_id, l.rating_basis, l.rate_applied, l.usage_start_date, l.service_type, i.partner_id
    FROM invoice_lines l LEFT JOIN invoices i ON i.invoice_id = l.invoice_id
    WHERE l.service_type <> 'FEE'
),
m AS (
    SELECT l.invoice_line_id,
           MIN(CASE WHEN l.rating_basis = 'PEAK' THEN r.peak_rate WHEN l.rating_basis = 'OFFPEAK' THEN r.offpeak_rate
                    ELSE r.rate_per_unit END) AS min_rate,
           MAX(CASE WHEN l.rating_basis = 'PEAK' THEN r.peak_rate WHEN l.rating_basis = 'OFFPEAK' THEN r.offpeak_rate
                    ELSE r.rate_per_unit END) AS max_rate
    FROM l JOIN rate_cards r
      ON r.partner_id = l.partner_id AND r.service_type = l.service_type
     AND r.effective_from <= l.usage_start_date
     AND COALESCE(r.effective_to, DATE '9999-12-31') >= l.usage_start_date
    GROUP BY l.invoice_line_id
)
SELECT l.invoice_line_id, l.rating_basis, l.rate_applied,
       CAST(m.min_rate AS DECIMAL(18,8)) AS min_rate, CAST(m.max_rate AS DECIMAL(18,8)) AS max_rate,
       CASE WHEN l.partner_id IS NULL OR l.usage_start_date IS NULL OR m.min_rate IS NULL
                 OR l.rate_applied IS NULL THEN 'NO_RATE'
            WHEN l.rate_applied BETWEEN m.min_rate AND m.max_rate THEN 'IN_RANGE'
            ELSE 'OUT_OF_RANGE' END AS audit_status
FROM l LEFT JOIN m ON m.invoice_line_id = l.invoice_line_id
"""

RATE_VERSION_HISTORY_SQL = """
WITH w AS (
    SELECT rate_card_id, rate_per_unit, effective_from,
           LAG(rate_card_id) OVER k AS previous_rate_card_id,
           LAG(rate_per_unit) OVER k AS previous_rate,
           ROW_NUMBER() OVER k AS rn,
           MAX(COALESCE(effective_to, DATE '9999-12-31')) OVER (k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS latest_end
    FROM rate_cards
    WINDOW k AS (PARTITION BY partner_id, service_type, destination_country, destination_prefix,
                              commitment_tier, currency ORDER BY effective_from, rate_card_id)
)
SELECT rate_card_id, previous_rate_card_id, previous_rate,
       CAST(rate_per_unit - previous_rate AS DECIMAL(19,8)) AS rate_change,
       CASE WHEN rn = 1 THEN 'FIRST'
            WHEN effective_from <= latest_end THEN 'OVERLAP'
            WHEN effective_from > latest_end + INTERVAL 1 DAY THEN 'GAP'
            ELSE 'CONTIGUOUS' END AS continuity
FROM w
"""
