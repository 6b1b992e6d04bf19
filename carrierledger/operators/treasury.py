"""Treasury: settlement timing, late payers, DSO, credit exposure, disputes, netting,
allocation of unapplied cash, currency exposure and cash-in forecasts.

Amounts in different currencies are added unconverted unless a report says it
converts (``fx_exposure``). Per-invoice payment histories are pre-summed per
(invoice, day) before any window, so no window holds more than one invoice's
payment days.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierledger.functions.columns import lit_date, month_start, ratio
from carrierledger.functions.sequencing import running_total_before
from carrierledger.operators.calendars import with_rate_on
from carrierledger.operators.receivables import open_invoices_as_of, receivable_invoices
from carrierledger.sources.schemas import MONEY, MONEY_SUM

ZERO = Decimal(0)
DOUBLE = T.DoubleType()


def _as_double(col: Column) -> Column:
    return col.cast(DOUBLE)


def invoice_settlement(invoices: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """When each invoice was settled: the first day cumulative payments covered its amount.

    Invoices other than CANCELLED (NULL status kept) issued by ``as_of``.
    Payments dated by ``as_of`` count, same-day payments together and refunds
    negative. ``settled_date`` is NULL while unsettled or for a NULL or
    non-positive amount.
    """
    end = lit_date(as_of)
    scoped = invoices.filter(
        (F.col("status").isNull() | (F.col("status") != "CANCELLED")) & (F.col("issue_date") <= end)
    ).select("invoice_id", "partner_id", "issue_date", "due_date", "invoice_amount")
    daily = (
        payments.filter(F.col("invoice_id").isNotNull() & (F.col("payment_date") <= end))
        .groupBy("invoice_id", "payment_date")
        .agg(F.sum("payment_amount").alias("paid"))
    )
    by_invoice = Window.partitionBy("invoice_id").orderBy("payment_date").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = daily.select("invoice_id", "payment_date", "paid", F.sum("paid").over(by_invoice).alias("cum_paid"))
    per_invoice = (
        cumulative.join(scoped.select("invoice_id", "invoice_amount"), "invoice_id", "inner")
        .groupBy("invoice_id")
        .agg(
            F.sum("paid").alias("paid_to_date"),
            F.min(
                F.when(
                    (F.col("invoice_amount") > 0) & (F.col("cum_paid") >= F.col("invoice_amount")),
                    F.col("payment_date"),
                )
            ).alias("settled_date"),
        )
    )
    return scoped.join(per_invoice, "invoice_id", "left").select(
        "invoice_id",
        "partner_id",
        "issue_date",
        "due_date",
        F.col("invoice_amount").cast(MONEY),
        F.coalesce(F.col("paid_to_date"), F.lit(ZERO)).cast(MONEY_SUM).alias("paid_to_date"),
        "settled_date",
        F.datediff("settled_date", "issue_date").cast(T.IntegerType()).alias("days_to_settle"),
        F.datediff("settled_date", "due_date").cast(T.IntegerType()).alias("days_late"),
    )


def dense_rank_desc(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Dense rank of ``value_col`` descending (1 = largest), equal values sharing a rank.

    Ranks the distinct values, a much smaller set than the rows, then joins
    them back.
    """
    ranks = df.select(value_col).distinct()
    ranked = ranks.select(value_col, F.dense_rank().over(Window.orderBy(F.col(value_col).desc())).alias(out_col))
    return df.join(ranked, df[value_col].eqNullSafe(ranked[value_col]), "left").drop(ranked[value_col])


def late_payers(invoices: DataFrame, payments: DataFrame, as_of: str, threshold: float = 0.5) -> DataFrame:
    """Per partner over invoices already due: share paid late or still open, mean days late, rank, flag."""
    end = lit_date(as_of)
    due = invoice_settlement(invoices, payments, as_of).filter(
        (F.col("due_date") < end) & (F.col("invoice_amount") > 0)
    )
    late = F.col("settled_date").isNull() | (F.col("settled_date") > F.col("due_date"))
    days_late = F.greatest(F.lit(0), F.datediff(F.coalesce(F.col("settled_date"), end), F.col("due_date")))
    per_partner = due.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("due_invoices"),
        F.count_if(late).alias("late_invoices"),
        F.avg(days_late.cast(DOUBLE)).alias("mean_days_late"),
    )
    shares = per_partner.withColumn("late_share", ratio(F.col("late_invoices"), F.col("due_invoices")))
    ranked = dense_rank_desc(shares, "late_share", "late_rank")
    return ranked.select(
        "partner_id",
        F.col("due_invoices").cast(T.LongType()),
        F.col("late_invoices").cast(T.LongType()),
        "late_share",
        "mean_days_late",
        F.col("late_rank").cast(T.IntegerType()),
        (F.col("late_share") > F.lit(threshold)).alias("is_late_payer"),
    )


def open_ar_per_partner(invoices: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Sum of positive balances per partner on ``as_of`` (issued and paid by then)."""
    return open_invoices_as_of(invoices, payments, as_of).groupBy("partner_id").agg(
        F.sum("open_amount").alias("open_ar")
    )


def partner_dso(
    invoices: DataFrame, payments: DataFrame, partners: DataFrame, as_of: str, days: int = 90
) -> DataFrame:
    """Days sales outstanding per partner: open AR over the amount invoiced in the last ``days`` days."""
    end = lit_date(as_of)
    window_invoiced = (
        receivable_invoices(invoices)
        .filter((F.col("issue_date") > F.date_sub(end, days)) & (F.col("issue_date") <= end))
        .groupBy("partner_id")
        .agg(F.sum("invoice_amount").alias("invoiced_window"))
    )
    joined = (
        partners.select("partner_id", "historical_dso_days", "risk_rating")
        .join(open_ar_per_partner(invoices, payments, as_of), "partner_id", "left")
        .join(window_invoiced, "partner_id", "left")
    )
    open_ar = F.coalesce(F.col("open_ar"), F.lit(ZERO)).cast(MONEY_SUM)
    invoiced = F.coalesce(F.col("invoiced_window"), F.lit(ZERO)).cast(MONEY_SUM)
    return joined.select(
        "partner_id",
        open_ar.alias("open_ar"),
        invoiced.alias("invoiced_window"),
        (ratio(open_ar, invoiced) * F.lit(float(days))).alias("dso_days"),
        "historical_dso_days",
        "risk_rating",
    )


def credit_exposure(
    invoices: DataFrame,
    payments: DataFrame,
    cdr: DataFrame,
    partners: DataFrame,
    as_of: str,
    horizon: int = 30,
    trailing_days: int = 90,
) -> DataFrame:
    """Open AR against the credit limit now and after ``horizon`` days at the trailing net rate.

    The trailing rate is usage rated in the last ``trailing_days`` days less
    receipts in the same days, per day. Status: BREACHED (over the limit now),
    LIKELY (projected over), WATCH (at least 80% used) or OK; NULL without a
    limit. Usage is summed per partner on the map side before any join.
    """
    end = lit_date(as_of)
    start = F.date_sub(end, trailing_days)
    usage = (
        cdr.filter((F.col("cdr_date") > start) & (F.col("cdr_date") <= end) & F.col("partner_id").isNotNull())
        .groupBy("partner_id")
        .agg(F.sum("rated_amount").alias("usage_90"))
    )
    receipts = (
        payments.filter((F.col("payment_date") > start) & (F.col("payment_date") <= end))
        .groupBy("partner_id")
        .agg(F.sum("payment_amount").alias("receipts_90"))
    )
    joined = (
        partners.select("partner_id", "credit_limit_amt")
        .join(open_ar_per_partner(invoices, payments, as_of), "partner_id", "left")
        .join(usage, "partner_id", "left")
        .join(receipts, "partner_id", "left")
    )
    open_ar = F.coalesce(F.col("open_ar"), F.lit(ZERO))
    net = F.coalesce(F.col("usage_90"), F.lit(ZERO)) - F.coalesce(F.col("receipts_90"), F.lit(ZERO))
    projected = _as_double(open_ar) + F.lit(float(horizon)) * _as_double(net) / F.lit(float(trailing_days))
    limit = F.col("credit_limit_amt")
    status = (
        F.when(limit.isNull(), F.lit(None).cast(T.StringType()))
        .when(open_ar > limit, F.lit("BREACHED"))
        .when(projected > _as_double(limit), F.lit("LIKELY"))
        .when(open_ar >= F.lit(Decimal("0.8")) * limit, F.lit("WATCH"))
        .otherwise(F.lit("OK"))
    )
    return joined.select(
        "partner_id",
        "credit_limit_amt",
        open_ar.cast(MONEY_SUM).alias("open_ar"),
        projected.alias("projected_ar"),
        ratio(open_ar, limit).alias("utilization"),
        status.alias("exposure_status"),
    )


def dispute_history(disputes: DataFrame, as_of: str) -> DataFrame:
    """Per partner and reason: count, disputed, unresolved and resolved amounts, mean days to close.

    A dispute is closed when RESOLVED or REJECTED with a resolution date by
    ``as_of``; days to close may be negative when a dispute closes before it
    opens.
    """
    end = lit_date(as_of)
    closed = F.col("dispute_status").isin("RESOLVED", "REJECTED") & (F.col("resolution_date") <= end)
    closed = F.coalesce(closed, F.lit(False))
    return (
        disputes.filter(F.col("dispute_date") <= end)
        .groupBy("partner_id", "dispute_reason")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("dispute_count"),
            F.sum("disputed_amount").cast(MONEY_SUM).alias("disputed_amount"),
            F.coalesce(F.sum(F.when(~closed, F.col("disputed_amount"))), F.lit(ZERO))
            .cast(MONEY_SUM)
            .alias("unresolved_amount"),
            F.coalesce(F.sum(F.when(closed, F.col("resolution_amount"))), F.lit(ZERO))
            .cast(MONEY_SUM)
            .alias("resolved_amount"),
            F.avg(F.when(closed, F.datediff("resolution_date", "dispute_date").cast(DOUBLE))).alias(
                "mean_days_to_close"
            ),
        )
    )


def netting_settlement(payments: DataFrame, partners: DataFrame) -> DataFrame:
    """Per partner, month and currency: cash, netting offsets and their sum.

    Flags offsets of partners without a netting agreement (flag false, NULL or
    partner unknown).
    """
    sums = (
        payments.filter(F.col("payment_date").isNotNull())
        .groupBy("partner_id", month_start("payment_date").alias("month"), "payment_currency")
        .agg(
            F.sum("payment_amount").alias("cash_amount"),
            F.coalesce(F.sum("netting_offset_amount"), F.lit(ZERO)).alias("offset_amount"),
        )
    )
    agreed = F.coalesce(F.col("netting_agreement_flag"), F.lit(False))
    return sums.join(partners.select("partner_id", "netting_agreement_flag"), "partner_id", "left").select(
        "partner_id",
        "month",
        "payment_currency",
        F.col("cash_amount").cast(MONEY_SUM),
        F.col("offset_amount").cast(MONEY_SUM),
        (F.col("cash_amount") + F.col("offset_amount")).cast(MONEY_SUM).alias("settled_total"),
        ((F.col("offset_amount") != 0) & ~agreed).alias("offset_without_agreement"),
    )


def _sweep(points: DataFrame, group: list[str], chunks: int) -> DataFrame:
    """Carry the current payment and invoice forward over range starts sorted by position.

    A window over a whole (partner, currency) group would put that group in
    one task. Instead the points are range-partitioned by (group, position)
    into ``chunks`` ordered chunks, so a large group spans many chunks of
    bounded size. A small per-chunk summary (last payment and invoice seen,
    first position) carries state across chunk boundaries, and the rest is a
    window inside each chunk.

    Range bounds come from sampling, which need not repeat exactly if the
    points were computed twice; the chunked points are therefore checkpointed
    once (to the session's reliable checkpoint folder) and both the summary
    and the rows read that one copy.
    """
    ranged = (
        points.repartitionByRange(chunks, *group, "pos")
        .checkpoint(eager=True)
        .withColumn("_chunk", F.spark_partition_id())
    )
    summary = ranged.groupBy(*group, "_chunk").agg(
        F.max_by("payment_id", F.when(F.col("payment_id").isNotNull(), F.col("pos"))).alias("_last_payment"),
        F.max_by("invoice_id", F.when(F.col("invoice_id").isNotNull(), F.col("pos"))).alias("_last_invoice"),
        F.min("pos").alias("_first_pos"),
    )
    across = Window.partitionBy(*group).orderBy("_chunk")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *group,
        "_chunk",
        F.last("_last_payment", ignorenulls=True).over(earlier).alias("_payment_in"),
        F.last("_last_invoice", ignorenulls=True).over(earlier).alias("_invoice_in"),
        F.lead("_first_pos").over(across).alias("_next_chunk_pos"),
    )
    within = Window.partitionBy(*group, "_chunk").orderBy("pos")
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    end = F.least("cash_total", "owed_total")
    return ranged.join(carried, group + ["_chunk"]).select(
        *group,
        "pos",
        F.coalesce(F.last("payment_id", ignorenulls=True).over(upto), F.col("_payment_in")).alias("payment_id"),
        F.coalesce(F.last("invoice_id", ignorenulls=True).over(upto), F.col("_invoice_in")).alias("invoice_id"),
        F.least(F.coalesce(F.lead("pos").over(within), F.col("_next_chunk_pos"), end), end).alias("next_pos"),
    )


def allocate_unapplied_cash(
    invoices: DataFrame, payments: DataFrame, as_of: str, chunks: int | None = None
) -> DataFrame:
    """Spread payments that name no invoice over the partner's open invoices in the same currency.

    Within each (partner, currency), open invoices queue by due date (NULL
    last) then id, and payments by date then id; both are laid end to end as
    cumulative ranges of money. A payment's allocation to an invoice is the
    overlap of their ranges; what is left of a payment stays unallocated
    (invoice NULL).

    Plan: the cumulative ranges come from block-wise running totals. The
    overlaps come from one sweep over the range starts of both sides (a union
    sorted by position, carrying the current invoice and payment forward), so
    the work is linear in invoices + payments, never a pairwise join. The
    sweep runs in ``chunks`` range partitions (default: the session's shuffle
    partitions), so no (partner, currency) group has to fit in one task.
    """
    if chunks is None:
        chunks = int(invoices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = lit_date(as_of)
    cash = payments.filter(
        F.col("invoice_id").isNull() & (F.col("payment_date") <= end) & (F.col("payment_amount") > 0)
    ).select(
        "payment_id",
        "partner_id",
        F.col("payment_currency").alias("currency"),
        "payment_date",
        F.col("payment_amount").cast(MONEY_SUM).alias("amount"),
    )
    owed = open_invoices_as_of(invoices, payments, as_of).select(
        "invoice_id",
        "partner_id",
        F.col("invoice_currency").alias("currency"),
        F.col("due_date").isNull().cast(T.IntegerType()).alias("due_missing"),
        "due_date",
        F.col("open_amount").alias("amount"),
    )
    group = ["partner_id", "currency"]
    cash = running_total_before(cash, group, ["payment_date"], "payment_id", "amount", "start")
    owed = running_total_before(owed, group, ["due_missing", "due_date"], "invoice_id", "amount", "start")
    # Only groups with both cash and open invoices can allocate anything.
    cash_totals = cash.groupBy(*group).agg(F.sum("amount").alias("cash_total"))
    owed_totals = owed.groupBy(*group).agg(F.sum("amount").alias("owed_total"))
    totals = cash_totals.join(owed_totals, group, "inner")
    points = (
        cash.select(*group, F.col("start").alias("pos"), "payment_id", F.lit(None).cast(T.LongType()).alias("invoice_id"))
        .unionByName(
            owed.select(*group, F.col("start").alias("pos"), F.lit(None).cast(T.LongType()).alias("payment_id"), "invoice_id")
        )
        .join(totals, group, "inner")
        .groupBy(*group, "pos", "cash_total", "owed_total")
        .agg(F.max("payment_id").alias("payment_id"), F.max("invoice_id").alias("invoice_id"))
    )
    swept = _sweep(points, group, chunks)
    allocated = (
        swept.filter(
            F.col("payment_id").isNotNull() & F.col("invoice_id").isNotNull() & (F.col("next_pos") > F.col("pos"))
        )
        .groupBy("payment_id", "invoice_id")
        .agg(F.sum(F.col("next_pos") - F.col("pos")).alias("allocated_amount"))
    )
    applied = allocated.groupBy("payment_id").agg(F.sum("allocated_amount").alias("applied"))
    remainder = (
        cash.join(applied, "payment_id", "left")
        .select(
            "payment_id",
            F.lit(None).cast(T.LongType()).alias("invoice_id"),
            (F.col("amount") - F.coalesce(F.col("applied"), F.lit(ZERO))).alias("allocated_amount"),
        )
        .filter(F.col("allocated_amount") > 0)
    )
    return (
        allocated.filter(F.col("allocated_amount") > 0)
        .unionByName(remainder)
        .select("payment_id", "invoice_id", F.col("allocated_amount").cast(MONEY_SUM))
    )


def fx_exposure(invoices: DataFrame, payments: DataFrame, fx: DataFrame, as_of: str) -> DataFrame:
    """Open receivables valued in USD at the issue-date rate and at the ``as_of`` rate.

    Rates are taken as of each day (latest published on or before it). A
    missing rate leaves the valuation NULL. Products are exact and rounded half
    away from zero to 6 decimals.
    """
    opened = open_invoices_as_of(invoices, payments, as_of).withColumn("as_of_day", lit_date(as_of))
    rated = with_rate_on(opened, "issue_date", "invoice_currency", fx, as_of, "issue_rate")
    rated = with_rate_on(rated, "as_of_day", "invoice_currency", fx, as_of, "as_of_rate")
    exact_open = F.col("open_amount").cast(MONEY)
    at_issue = F.round(exact_open * F.col("issue_rate"), 6).cast(T.DecimalType(38, 6))
    at_as_of = F.round(exact_open * F.col("as_of_rate"), 6).cast(T.DecimalType(38, 6))
    return rated.select(
        "invoice_id",
        "partner_id",
        "invoice_currency",
        F.col("open_amount").cast(MONEY_SUM),
        "issue_rate",
        "as_of_rate",
        at_issue.alias("open_usd_at_issue"),
        at_as_of.alias("open_usd_as_of"),
        (at_as_of - at_issue).cast(T.DecimalType(38, 6)).alias("fx_difference"),
    )


def realized_fx_result(payments: DataFrame, invoices: DataFrame, fx: DataFrame) -> DataFrame:
    """What exchange rates changed between issuing an invoice and being paid, per partner, month and currency.

    Each payment of an invoice is valued in USD at the rate of the issue date
    and at its own rate (its recorded one, else that of the payment date).
    Payments that lack either rate are counted and left out of the sums.
    """
    issued = invoices.filter(F.col("issue_date").isNotNull()).select("invoice_id", "issue_date")
    paid = payments.select(
        "partner_id", "invoice_id", "payment_date", "payment_amount", "payment_currency", "fx_rate_to_usd"
    ).join(issued, "invoice_id")
    last = F.greatest(F.max("issue_date"), F.max("payment_date"))
    end = paid.agg(last).first()[0]
    if end is None:
        end = "1970-01-01"
    rated = with_rate_on(paid, "issue_date", "payment_currency", fx, end, "issue_rate")
    rated = with_rate_on(rated, "payment_date", "payment_currency", fx, end, "day_rate")
    own = F.coalesce("fx_rate_to_usd", "day_rate")
    has_both = F.col("issue_rate").isNotNull() & own.isNotNull()
    valued = rated.select(
        "partner_id",
        month_start("payment_date").alias("month"),
        "payment_currency",
        F.when(has_both, F.col("payment_amount")).alias("paid"),
        F.when(has_both, F.round(F.col("payment_amount") * F.col("issue_rate"), 6)).cast("decimal(28,6)").alias("at_issue"),
        F.when(has_both, F.round(F.col("payment_amount") * own, 6)).cast("decimal(28,6)").alias("at_payment"),
        (~has_both).alias("unrated"),
    )
    return valued.groupBy("partner_id", "month", "payment_currency").agg(
        F.sum("paid").cast("decimal(28,6)").alias("paid_amount"),
        F.sum("at_issue").cast("decimal(38,6)").alias("usd_at_issue"),
        F.sum("at_payment").cast("decimal(38,6)").alias("usd_at_payment"),
        (F.sum("at_payment") - F.sum("at_issue")).cast("decimal(38,6)").alias("fx_result"),
        F.count_if("unrated").alias("unrated_payments"),
    )


# Reference SQL (DuckDB), written in the plainest form: correlated sums and pairwise overlaps.
_SETTLEMENT_CTE = """
scoped AS (
    SELECT invoice_id, partner_id, issue_date, due_date, invoice_amount
    FROM invoices
    WHERE (status IS NULL OR status <> 'CANCELLED') AND issue_date <= DATE '2024-12-31'
),
pay AS (
    SELECT invoice_id, payment_date, SUM(payment_amount) AS paid
    FROM payments WHERE invoice_id IS NOT NULL AND payment_date <= DATE '2024-12-31'
    GROUP BY invoice_id, payment_date
),
settlement AS (
    SELECT s.*,
           COALESCE((SELECT SUM(p.paid) FROM pay p WHERE p.invoice_id = s.invoice_id), 0) AS paid_to_date,
           CASE WHEN s.invoice_amount > 0 THEN
               (SELECT MIN(p.payment_date) FROM pay p
                 WHERE p.invoice_id = s.invoice_id
                   AND (SELECT SUM(q.paid) FROM pay q
                         WHERE q.invoice_id = s.invoice_id AND q.payment_date <= p.payment_date) >= s.invoice_amount)
           END AS settled_date
    FROM scoped s
)"""

INVOICE_SETTLEMENT_SQL = (
    "WITH"
    + _SETTLEMENT_CTE
    + """
SELECT invoice_id, partner_id, issue_date, due_date, invoice_amount,
       CAST(paid_to_date AS DECIMAL(28,6)) AS paid_to_date, settled_date,
       CAST(settled_date - issue_date AS INTEGER) AS days_to_settle,
       CAST(settled_date - due_date AS INTEGER) AS days_late
FROM settlement
"""
)

LATE_PAYERS_SQL = (
    "WITH"
    + _SETTLEMENT_CTE
    + """,
due AS (SELECT * FROM settlement WHERE due_date < DATE '2024-12-31' AND invoice_amount > 0),
per AS (
    SELECT partner_id, COUNT(*) AS due_invoices,
           COUNT(*) FILTER (WHERE settled_date IS NULL OR settled_date > due_date) AS late_invoices,
           AVG(CAST(GREATEST(0, COALESCE(settled_date, DATE '2024-12-31') - due_date) AS DOUBLE)) AS mean_days_late
    FROM due GROUP BY partner_id
)
SELECT partner_id, CAST(due_invoices AS BIGINT) AS due_invoices, CAST(late_invoices AS BIGINT) AS late_invoices,
       CAST(late_invoices AS DOUBLE) / due_invoices AS late_share, mean_days_late,
       CAST(DENSE_RANK() OVER (ORDER BY CAST(late_invoices AS DOUBLE) / due_invoices DESC) AS INTEGER) AS late_rank,
       CAST(late_invoices AS DOUBLE) / due_invoices > 0.5 AS is_late_payer
FROM per
"""
)

_OPEN_AS_OF_CTE = """
open_as_of AS (
    SELECT i.invoice_id, i.partner_id, i.invoice_currency, i.issue_date, i.due_date,
           i.invoice_amount - COALESCE((SELECT SUM(p.payment_amount) FROM payments p
                                        WHERE p.invoice_id = i.invoice_id
                                          AND p.payment_date <= DATE '2024-12-31'), 0) AS open_amount
    FROM invoices i
    WHERE i.status IS NOT NULL AND i.status <> 'CANCELLED' AND i.issue_date <= DATE '2024-12-31'
),
open_pos AS (SELECT * FROM open_as_of WHERE open_amount > 0)"""

PARTNER_DSO_SQL = (
    "WITH"
    + _OPEN_AS_OF_CTE
    + """,
ar AS (SELECT partner_id, SUM(open_amount) AS open_ar FROM open_pos GROUP BY partner_id),
win AS (SELECT partner_id, SUM(invoice_amount) AS invoiced_window FROM invoices
        WHERE status IS NOT NULL AND status <> 'CANCELLED'
          AND issue_date > DATE '2024-12-31' - INTERVAL 90 DAY AND issue_date <= DATE '2024-12-31'
        GROUP BY partner_id)
SELECT p.partner_id, CAST(COALESCE(ar.open_ar, 0) AS DECIMAL(28,6)) AS open_ar,
       CAST(COALESCE(win.invoiced_window, 0) AS DECIMAL(28,6)) AS invoiced_window,
       CASE WHEN COALESCE(win.invoiced_window, 0) <> 0
            THEN CAST(COALESCE(ar.open_ar, 0) AS DOUBLE) / CAST(win.invoiced_window AS DOUBLE) * 90 END AS dso_days,
       p.historical_dso_days, p.risk_rating
FROM partners p LEFT JOIN ar ON ar.partner_id = p.partner_id LEFT JOIN win ON win.partner_id = p.partner_id
"""
)

CREDIT_EXPOSURE_SQL = (
    "WITH"
    + _OPEN_AS_OF_CTE
    + """,
ar AS (SELECT partner_id, SUM(open_amount) AS open_ar FROM open_pos GROUP BY partner_id),
u AS (SELECT partner_id, SUM(rated_amount) AS usage_90 FROM cdr_aggregates
      WHERE cdr_date > DATE '2024-12-31' - INTERVAL 90 DAY AND cdr_date <= DATE '2024-12-31' GROUP BY partner_id),
r AS (SELECT partner_id, SUM(payment_amount) AS receipts_90 FROM payments
      WHERE payment_date > DATE '2024-12-31' - INTERVAL 90 DAY AND payment_date <= DATE '2024-12-31'
      GROUP BY partner_id),
j AS (
    SELECT p.partner_id, p.credit_limit_amt, COALESCE(ar.open_ar, 0) AS open_ar,
           CAST(COALESCE(ar.open_ar, 0) AS DOUBLE)
             + 30 * CAST(COALESCE(u.usage_90, 0) - COALESCE(r.receipts_90, 0) AS DOUBLE) / 90 AS projected_ar
    FROM partners p LEFT JOIN ar ON ar.partner_id = p.partner_id
    LEFT JOIN u ON u.partner_id = p.partner_id LEFT JOIN r ON r.partner_id = p.partner_id
)
SELECT partner_id, credit_limit_amt, CAST(open_ar AS DECIMAL(28,6)) AS open_ar, projected_ar,
       CASE WHEN credit_limit_amt <> 0 THEN CAST(open_ar AS DOUBLE) / CAST(credit_limit_amt AS DOUBLE) END
           AS utilization,
       CASE WHEN credit_limit_amt IS NULL THEN NULL
            WHEN open_ar > credit_limit_amt THEN 'BREACHED'
            WHEN projected_ar > CAST(credit_limit_amt AS DOUBLE) THEN 'LIKELY'
            WHEN open_ar >= 0.8 * credit_limit_amt THEN 'WATCH'
            ELSE 'OK' END AS exposure_status
FROM j
"""
)

DISPUTE_HISTORY_SQL = """
WITH d AS (
    SELECT *, COALESCE(dispute_status IN ('RESOLVED', 'REJECTED') AND resolution_date <= DATE '2024-12-31', FALSE)
                  AS closed
    FROM disputes WHERE dispute_date <= DATE '2024-12-31'
)
SELECT partner_id, dispute_reason, CAST(COUNT(*) AS BIGINT) AS dispute_count,
       CAST(SUM(disputed_amount) AS DECIMAL(28,6)) AS disputed_amount,
       CAST(COALESCE(SUM(disputed_amount) FILTER (WHERE NOT closed), 0) AS DECIMAL(28,6)) AS unresolved_amount,
       CAST(COALESCE(SUM(resolution_amount) FILTER (WHERE closed), 0) AS DECIMAL(28,6)) AS resolved_amount,
       AVG(CAST(resolution_date - dispute_date AS DOUBLE)) FILTER (WHERE closed) AS mean_days_to_close
FROM d GROUP BY partner_id, dispute_reason
"""

NETTING_SETTLEMENT_SQL = """
WITH s AS (
    SELECT partner_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, payment_currency,
           SUM(payment_amount) AS cash_amount, COALESCE(SUM(netting_offset_amount), 0) AS offset_amount
    FROM payments WHERE payment_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT s.partner_id, s.month, s.payment_currency,
       CAST(s.cash_amount AS DECIMAL(28,6)) AS cash_amount, CAST(s.offset_amount AS DECIMAL(28,6)) AS offset_amount,
       CAST(s.cash_amount + s.offset_amount AS DECIMAL(28,6)) AS settled_total,
       s.offset_amount <> 0 AND NOT COALESCE(p.netting_agreement_flag, FALSE) AS offset_without_agreement
FROM s LEFT JOIN partners p ON p.partner_id = s.partner_id
"""

ALLOCATE_UNAPPLIED_CASH_SQL = (
    "WITH"
    + _OPEN_AS_OF_CTE
    + """,
cash AS (
    SELECT payment_id, partner_id, payment_currency AS currency, payment_amount AS amount,
           SUM(payment_amount) OVER (PARTITION BY partner_id, payment_currency ORDER BY payment_date, payment_id)
               - payment_amount AS lo
    FROM payments
    WHERE invoice_id IS NULL AND payment_date <= DATE '2024-12-31' AND payment_amount > 0
),
owed AS (
    SELECT invoice_id, partner_id, invoice_currency AS currency, open_amount AS amount,
           SUM(open_amount) OVER (PARTITION BY partner_id, invoice_currency
                                  ORDER BY due_date NULLS LAST, invoice_id) - open_amount AS lo
    FROM open_pos
),
pairs AS (
    SELECT c.payment_id, o.invoice_id,
           LEAST(c.lo + c.amount, o.lo + o.amount) - GREATEST(c.lo, o.lo) AS allocated_amount
    FROM cash c JOIN owed o ON o.partner_id = c.partner_id AND o.currency = c.currency
),
alloc AS (SELECT * FROM pairs WHERE allocated_amount > 0),
rest AS (
    SELECT c.payment_id, CAST(NULL AS BIGINT) AS invoice_id,
           c.amount - COALESCE((SELECT SUM(a.allocated_amount) FROM alloc a WHERE a.payment_id = c.payment_id), 0)
               AS allocated_amount
    FROM cash c
)
SELECT payment_id, invoice_id, CAST(allocated_amount AS DECIMAL(28,6)) AS allocated_amount FROM alloc
UNION ALL
SELECT payment_id, invoice_id, CAST(allocated_amount AS DECIMAL(28,6)) FROM rest WHERE allocated_amount > 0
"""
)

FX_EXPOSURE_SQL = (
    "WITH"
    + _OPEN_AS_OF_CTE
    + """,
rated AS (
    SELECT o.*,
           (SELECT f.exchange_rate FROM fx_rates f
             WHERE f.to_currency = 'USD' AND f.from_currency = o.invoice_currency AND f.rate_date <= o.issue_date
             ORDER BY f.rate_date DESC, f.created_at DESC, f.exchange_rate DESC LIMIT 1) AS issue_rate,
           (SELECT f.exchange_rate FROM fx_rates f
             WHERE f.to_currency = 'USD' AND f.from_currency = o.invoice_currency
               AND f.rate_date <= DATE '2024-12-31'
             ORDER BY f.rate_date DESC, f.created_at DESC, f.exchange_rate DESC LIMIT 1) AS as_of_rate
    FROM open_pos o
),
valued AS (
    SELECT *, CAST(ROUND(CAST(open_amount AS DECIMAL(38,6)) * issue_rate, 6) AS DECIMAL(38,6)) AS at_issue,
              CAST(ROUND(CAST(open_amount AS DECIMAL(38,6)) * as_of_rate, 6) AS DECIMAL(38,6)) AS at_as_of
    FROM rated
)
SELECT invoice_id, partner_id, invoice_currency, CAST(open_amount AS DECIMAL(28,6)) AS open_amount,
       issue_rate, as_of_rate, at_issue AS open_usd_at_issue, at_as_of AS open_usd_as_of,
       CAST(at_as_of - at_issue AS DECIMAL(38,6)) AS fx_difference
FROM valued
"""
)

REALIZED_FX_RESULT_SQL = """
WITH paid AS (
    SELECT y.*, i.issue_date FROM payments y JOIN invoices i ON i.invoice_id = y.invoice_id
    WHERE i.issue_date IS NOT NULL
),
rated AS (
    SELECT p.*,
           (SELECT f.exchange_rate FROM fx_rates f
            WHERE f.to_currency = 'USD' AND f.from_currency = p.payment_currency AND f.rate_date <= p.issue_date
            ORDER BY f.rate_date DESC, f.created_at DESC, f.exchange_rate DESC LIMIT 1) AS issue_rate,
           COALESCE(p.fx_rate_to_usd,
                    (SELECT f.exchange_rate FROM fx_rates f
                     WHERE f.to_currency = 'USD' AND f.from_currency = p.payment_currency
                       AND f.rate_date <= p.payment_date
                     ORDER BY f.rate_date DESC, f.created_at DESC, f.exchange_rate DESC LIMIT 1)) AS paid_rate
    FROM paid p
),
valued AS (
    SELECT *, issue_rate IS NOT NULL AND paid_rate IS NOT NULL AS has_both,
           ROUND(CAST(payment_amount AS DECIMAL(22,6)) * CAST(issue_rate AS DECIMAL(16,8)), 6) AS at_issue,
           ROUND(CAST(payment_amount AS DECIMAL(22,6)) * CAST(paid_rate AS DECIMAL(16,8)), 6) AS at_payment
    FROM rated
)
SELECT partner_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, payment_currency,
       CAST(SUM(payment_amount) FILTER (has_both) AS DECIMAL(28,6)) AS paid_amount,
       CAST(SUM(at_issue) FILTER (has_both) AS DECIMAL(38,6)) AS usd_at_issue,
       CAST(SUM(at_payment) FILTER (has_both) AS DECIMAL(38,6)) AS usd_at_payment,
       CAST(SUM(at_payment - at_issue) FILTER (has_both) AS DECIMAL(38,6)) AS fx_result,
       CAST(COUNT(*) FILTER (NOT has_both) AS BIGINT) AS unrated_payments
FROM valued GROUP BY ALL
"""
