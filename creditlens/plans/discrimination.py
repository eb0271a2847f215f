"""How well measures separate defaulters, and where a firm stands among its peers.

Both need the rank of every value in groups of any size.  Running totals over ranges of values
replace a sort of a large group in one task.  Where ranks are only summed up, equal values are
counted first; where every row gets its own, rows are ranked inside their range.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators.quantiles import melt
from creditlens.operators.running import running_totals
from creditlens.plans.common import CURRENT_FILINGS_CTE, staged_current
from creditlens.plans.scores import SCORED_CTE, scored_rows
from creditlens.schema import FIRM_YEAR, K_COLUMNS, MEASURE_COLUMNS
from creditlens.session import broadcast_if_small, cut_lineage
from creditlens.sources.tables import Tables


def following_defaults(events: DataFrame) -> DataFrame:
    """Firm-years followed by a default between 1 July of the next year and 30 June of the year after."""
    half_year_back = F.add_months("defaulted_at", F.lit(-6))
    return events.select("firm_id", (F.year(half_year_back) - 1).alias("fiscal_year")).distinct()


def separation(values: DataFrame) -> DataFrame:
    """AUC and Kolmogorov-Smirnov distance per measure of (measure, value, defaulted).

    The AUC is the share of pairs of a sound and a defaulted row in which the sound one has
    the higher value, equal values counting half.  Both are null if either group is empty.
    """
    counts = values.groupBy("measure", "value").agg(
        F.count_if("defaulted").alias("bad"), F.count_if(~F.col("defaulted")).alias("good"))
    up_to = cut_lineage(running_totals(counts, ["measure"], ["value"], {"bad_up_to": "bad", "good_up_to": "good"}))
    totals = up_to.groupBy("measure").agg(F.sum("bad").alias("bads"), F.sum("good").alias("goods"))
    bads, goods = F.col("bads").cast("double"), F.col("goods").cast("double")
    higher = F.col("bad") * (F.col("goods") - F.col("good_up_to") + F.col("good") / 2)
    gap = F.abs(F.try_divide(F.col("bad_up_to"), bads) - F.try_divide(F.col("good_up_to"), goods))
    return up_to.join(F.broadcast(totals), "measure").groupBy("measure", "bads", "goods").agg(
        F.sum(higher).alias("pairs"), F.max(gap).alias("ks")).select(
        "measure", (F.col("bads") + F.col("goods")).alias("firm_years"), F.col("bads").alias("defaults"),
        F.try_divide("pairs", bads * goods).alias("auc"), "ks")


def default_discrimination(spark: SparkSession, root: str) -> DataFrame:
    """AUC and KS of every ratio and of the equal-weight score against defaults of the following year."""
    measures = [*K_COLUMNS, "score"]
    defaults = following_defaults(Tables(spark, root).default_events).withColumn("defaulted", F.lit(True))
    rows = scored_rows(spark, root).join(defaults, FIRM_YEAR, "left").withColumn(
        "defaulted", F.coalesce("defaulted", F.lit(False)))
    found = separation(melt(rows, measures, ["defaulted"], "measure"))
    none = F.lit(0).cast("long")
    return spark.createDataFrame([(m,) for m in measures], "measure string").join(found, "measure", "left").select(
        "measure", F.coalesce("firm_years", none).alias("firm_years"), F.coalesce("defaults", none).alias("defaults"),
        "auc", "ks")


DEFAULT_DISCRIMINATION_SQL = f"""
WITH {SCORED_CTE},
flagged AS (SELECT s.*, EXISTS (SELECT 1 FROM default_events e WHERE e.firm_id = s.firm_id
              AND e.defaulted_at >= make_timestamp(s.fiscal_year + 1, 7, 1, 0, 0, 0)
              AND e.defaulted_at < make_timestamp(s.fiscal_year + 2, 7, 1, 0, 0, 0)) AS bad FROM scored s),
long AS (UNPIVOT (SELECT bad, score, {", ".join(K_COLUMNS)} FROM flagged)
         ON score, {", ".join(K_COLUMNS)} INTO NAME measure VALUE value),
r AS (SELECT measure, bad, rank() OVER w + (count(*) OVER (PARTITION BY measure, value) - 1) / 2.0 AS mid,
             count(*) FILTER (bad) OVER w AS b, count(*) FILTER (NOT bad) OVER w AS g
      FROM long WINDOW w AS (PARTITION BY measure ORDER BY value)),
n AS (SELECT measure, count(*) AS rows, count(*) FILTER (bad) AS bads, count(*) FILTER (NOT bad) AS goods
      FROM long GROUP BY measure),
out AS (SELECT measure, rows, bads, CASE WHEN bads * goods > 0 THEN
               (sum(mid) FILTER (NOT bad) - goods * (goods + 1) / 2.0) / (bads * goods) END AS auc,
               CASE WHEN bads * goods > 0 THEN max(abs(b / bads - g / goods)) END AS ks
        FROM r JOIN n USING (measure) GROUP BY measure, rows, bads, goods)
SELECT m AS measure, coalesce(rows, 0) AS firm_years, coalesce(bads, 0) AS defaults, auc, ks
FROM (SELECT unnest({[*K_COLUMNS, "score"]}) AS m) LEFT JOIN out ON m = measure
"""


# Rows of a group that are ranked together; a larger group is cut into ranges of values first.
MAX_RANKED_ROWS = 500_000


def _in_ranges(values: DataFrame, large: DataFrame, group: list[str], parts: int) -> DataFrame:
    """`values` with `_range` numbering about `parts` ranges of values in each `large` group; equal values share one."""
    shares = [i / parts for i in range(1, parts)]
    edges = cut_lineage(values.join(broadcast_if_small(large), group).groupBy(*group)
                        .agg(F.percentile_approx("value", shares).alias("_edges")))
    below = F.size(F.filter("_edges", lambda edge: edge < F.col("value")))
    return (values.join(broadcast_if_small(edges), group, "left")
            .withColumn("_range", F.when(F.col("_edges").isNotNull(), below).otherwise(0)).drop("_edges"))


def standings(values: DataFrame, group: list[str], higher_is_better: str, max_rows: int = MAX_RANKED_ROWS) -> DataFrame:
    """`values` plus `peers` and `standing`: the share of the group's other values that are worse.

    Equal values count half; the standing is null without peers.  Rows with a null value or group
    are left out.  `higher_is_better` names a boolean column that is the same for a whole group.
    """
    placed = values.where(" AND ".join(f"`{c}` IS NOT NULL" for c in [*group, "value"])).withColumn("_range", F.lit(0))
    ranges = cut_lineage(placed.groupBy(*group, "_range").agg(F.count("*").alias("_rows")))
    largest = ranges.agg(F.max("_rows")).first()[0] or 0
    if largest > max_rows:
        large = ranges.where(F.col("_rows") > max_rows).select(*group)
        placed = _in_ranges(placed, large, group, ceil(largest / max_rows))
        ranges = cut_lineage(placed.groupBy(*group, "_range").agg(F.count("*").alias("_rows")))
    totals = running_totals(ranges, group, ["_range"], {"_end": "_rows"}).select(
        *group, "_range", (F.col("_end") - F.col("_rows")).alias("_before"),
        F.max("_end").over(Window.partitionBy(*group)).alias("_n"))

    inside = Window.partitionBy(*group, "_range").orderBy("value")
    ranked = placed.withColumns({"_rank": F.rank().over(inside), "_up_to": F.count("*").over(inside)})
    smaller, larger = F.col("_before") + F.col("_rank") - 1, F.col("_n") - F.col("_before") - F.col("_up_to")
    worse = F.when(F.col(higher_is_better), smaller).otherwise(larger) + (F.col("_up_to") - F.col("_rank")) / 2
    return ranked.join(broadcast_if_small(cut_lineage(totals)), [*group, "_range"]).select(
        *values.columns, (F.col("_n") - 1).alias("peers"), F.try_divide(worse, F.col("_n") - 1).alias("standing"))


def peer_standing(spark: SparkSession, root: str) -> DataFrame:
    """Standing of every firm-year among its industry's filings of the year, per ratio with a good direction."""
    t = Tables(spark, root)
    better = {r["ratio_name"]: r["better"] for r in t.ratio_catalog.where("better IN ('higher', 'lower')").collect()}
    ratios = [c for c in MEASURE_COLUMNS if c in better]
    rows = staged_current(spark, root, [*FIRM_YEAR, "sector_id", *ratios])
    # Few filings lack a sector, so only these meet the firms.
    own = t.firms.select("firm_id", "sector_id").where("sector_id IS NOT NULL")
    found = rows.where("sector_id IS NULL").drop("sector_id").join(own, "firm_id")
    known = rows.where("sector_id IS NOT NULL").unionByName(found)
    values = melt(known, ratios, [*FIRM_YEAR, "sector_id"], "ratio_name").where("value IS NOT NULL")
    up = F.col("ratio_name").isin([c for c in ratios if better[c] == "higher"])
    return standings(values.withColumn("up", up), ["fiscal_year", "sector_id", "ratio_name"], "up").select(
        *FIRM_YEAR, "ratio_name", "sector_id", "value", "peers", "standing")


PEER_STANDING_SQL = f"""
WITH {CURRENT_FILINGS_CTE},
placed AS (SELECT c.* REPLACE (coalesce(c.sector_id, f.sector_id) AS sector_id)
           FROM current c LEFT JOIN (SELECT DISTINCT firm_id, sector_id FROM firms) f USING (firm_id)),
long AS (UNPIVOT (SELECT firm_id, fiscal_year, sector_id, {", ".join(MEASURE_COLUMNS)} FROM placed WHERE sector_id IS NOT NULL)
         ON {", ".join(MEASURE_COLUMNS)} INTO NAME ratio_name VALUE value),
r AS (SELECT l.*, better, rank() OVER (PARTITION BY fiscal_year, sector_id, l.ratio_name ORDER BY value) - 1 AS smaller,
             count(*) OVER (PARTITION BY fiscal_year, sector_id, l.ratio_name, value) AS equal,
             count(*) OVER (PARTITION BY fiscal_year, sector_id, l.ratio_name) AS n
      FROM long l JOIN ratio_catalog c ON c.ratio_name = l.ratio_name WHERE better IN ('higher', 'lower'))
SELECT firm_id, fiscal_year, ratio_name, sector_id, value, n - 1 AS peers,
       (CASE better WHEN 'higher' THEN smaller ELSE n - smaller - equal END + (equal - 1) / 2.0) / nullif(n - 1, 0) AS standing
FROM r
"""
