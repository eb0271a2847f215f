"""Curation of deliveries: current filings, latest analyst ratings, rule checks.

Both reductions are written as a key-grouped `max_by`, not a window: the
aggregate combines partially on the map side, is associative (so loading
deliveries in batches and merging by key gives the same table as one run),
and ignores arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.schema import FIRM_YEAR, FIRST_FISCAL_YEAR, LAST_FISCAL_YEAR, MEASURE_COLUMNS

FILING_COLUMNS = ["firm_id", "fiscal_year", "filing_id", "revision", "submitted_at",
                  "sector_id", "channel"] + MEASURE_COLUMNS


def nan_to_null(column: str) -> Column:
    """NaN means missing: turn it into NULL."""
    c = F.col(column)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c).alias(column)


def clean_filing_values(filings: DataFrame) -> DataFrame:
    """NaN -> NULL in the measures present and `channel` trimmed and lower-cased."""
    def cleaned(c: str) -> Column:
        if c == "channel":
            return F.lower(F.trim("channel")).alias("channel")
        return nan_to_null(c) if c in MEASURE_COLUMNS else F.col(c)
    return filings.select(*[cleaned(c) for c in filings.columns])


# Order among reports of one firm-year: revision, then arrival, then delivery id.
PRECEDENCE_COLUMNS = ["revision", "submitted_at", "filing_id"]


def filing_precedence() -> Column:
    """Order among reports of one firm-year: revision, then arrival, then delivery id."""
    return F.struct(*PRECEDENCE_COLUMNS)


def reduce_to_current(filings: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One row per (firm_id, fiscal_year): the report that takes precedence.

    Repeated deliveries are whole-row copies, so they cannot change the winner.
    The winner depends only on the precedence columns, so `payload` (default:
    every filing column) may be any subset and still yields the same rows.
    """
    payload = payload or [c for c in FILING_COLUMNS if c not in FIRM_YEAR]
    winner = F.max_by(F.struct(*payload), filing_precedence()).alias("w")
    return (filings.groupBy(*FIRM_YEAR).agg(winner)
            .select(*FIRM_YEAR, *[F.col(f"w.{c}").alias(c) for c in payload]))


def current_filings(ratio_filings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current filings: valid fiscal years, latest correction per firm-year, NaN as NULL.

    `columns` names the filing columns to keep besides the key (default: all).
    Only those and the precedence columns are carried through the reduction, so
    the parquet scan reads just them: an aggregate over a struct of every column
    would otherwise keep every column alive.
    """
    if columns is None:
        keep = FILING_COLUMNS
    else:
        fixed = FIRM_YEAR + PRECEDENCE_COLUMNS
        keep = [c for c in FILING_COLUMNS if c in fixed or c in columns]
    valid = ratio_filings.where(F.col("fiscal_year").between(FIRST_FISCAL_YEAR, LAST_FISCAL_YEAR))
    return reduce_to_current(clean_filing_values(valid.select(*keep)),
                             [c for c in keep if c not in FIRM_YEAR])


def merge_current(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert new deliveries into an existing current-filings table by key."""
    incoming = current_filings(deliveries)
    return reduce_to_current(existing.select(*FILING_COLUMNS).unionByName(incoming))


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Listwise deletion: rows with every one of `columns` non-NULL."""
    return df.dropna(how="any", subset=columns)


def latest_ratings(analyst_ratings: DataFrame) -> DataFrame:
    """The rating in force per firm-year: latest non-NULL rating, then largest rating_id."""
    rated = F.col("rating").isNotNull()
    order = F.when(rated, F.struct("rated_at", "rating_id"))
    label = F.max_by(F.struct("rating", "rating_id", "rated_at"), order).alias("w")
    return (analyst_ratings.groupBy(*FIRM_YEAR)
            .agg(label, F.count(F.lit(1)).alias("n_ratings"),
                 F.count("rating").alias("n_rated"))
            .where(F.col("n_rated") > 0)
            .select(*FIRM_YEAR, F.col("w.rating").cast("int").alias("rating"),
                    F.col("w.rating_id").alias("rating_id"),
                    F.col("w.rated_at").alias("rated_at"),
                    F.col("n_ratings").cast("bigint").alias("n_ratings")))


def with_latest_rating(filings: DataFrame, analyst_ratings: DataFrame,
                       how: str = "inner") -> DataFrame:
    """Attach the latest analyst rating to each firm-year (equi-join on the key)."""
    labels = latest_ratings(analyst_ratings).select(*FIRM_YEAR, "rating")
    return filings.join(labels, FIRM_YEAR, how)


def rule_breaks(ratio_filings: DataFrame, firms: DataFrame, sectors: DataFrame) -> DataFrame:
    """One row per (filing_id, rule) broken by a delivered filing.

    Rules: 'year' (outside 2005..2011), 'negative_headcount', 'equity_share'
    (k8 outside [0, 1]), 'no_firm' (unknown firm_id) and 'unknown_sector'.
    NULL and NaN values break no rule.  Firm and sector existence are
    semi-joins against the key sets, which Spark broadcasts when they are small.
    """
    rows = ratio_filings.select("filing_id", "firm_id", "fiscal_year", "sector_id",
                                nan_to_null("empl_num"), nan_to_null("k8"))
    known_firm = firms.select(F.col("firm_id").alias("_firm"), F.lit(True).alias("_has_firm")).distinct()
    known_sector = sectors.select(F.col("sector_id").alias("_sector"), F.lit(True).alias("_has_sector"))
    flagged = (rows.join(known_firm, rows.firm_id == known_firm._firm, "left")
               .join(known_sector, rows.sector_id == known_sector._sector, "left"))
    year_bad = ~F.col("fiscal_year").between(FIRST_FISCAL_YEAR, LAST_FISCAL_YEAR)
    rules = [
        ("year", year_bad),
        ("negative_headcount", F.col("empl_num") < 0),
        ("equity_share", (F.col("k8") < 0) | (F.col("k8") > 1)),
        ("no_firm", F.col("_has_firm").isNull()),
        ("unknown_sector", F.col("sector_id").isNotNull() & F.col("_has_sector").isNull()),
    ]
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (flagged.select("filing_id", "firm_id", "fiscal_year",
                           F.explode(F.array_compact(broken)).alias("rule"))
            .dropDuplicates(["filing_id", "rule"])
            .select("filing_id", "rule", "firm_id", "fiscal_year"))
