"""Order selection for manual review: stratified audit sampling and anomaly scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_hour
from tillhouse.operators.frames import stack_rows
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.ranking import first_per_group
from tillhouse.sources.scratch import materialize

# Anomaly signals, each a pair of SQL expressions: (peer group key, histogram bin).
SIGNALS = {
    "tax_rate": ("0", "floor(100 * double(tax) / double(salesprice) + 0.5D)"),
    "quantity": ("customertype_id", "length(bin(quantity))"),
    "unitprice": ("productline_id", "length(bin(bigint(ceil(unitprice))))"),
    "hour": ("branch_id", "hour"),
    "payment": ("customertype_id", "paymenttype_id"),
}


def draw_audit_sample(
    orders: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` orders per branch; each represents ``weight`` orders.

    The orders with the smallest hash of seed and order ID are selected, so the sample is
    deterministic regardless of row order or retries.
    """
    orders = orders.select("order_id", "branch_id", "invoice", "dt")
    hashed_orders = orders.withColumn("lot", F.xxhash64(F.lit(seed), "order_id"))
    weight = F.expr(f"count(*) / least(count(*), {sample_size}) AS weight")
    return (
        first_per_group(hashed_orders, ["branch_id"], ["lot", "order_id"], sample_size)
        .join(orders.groupBy("branch_id").agg(weight), "branch_id")
        .select(*orders.columns, "weight")
    )


def rank_by_anomaly_score(sales: DataFrame) -> DataFrame:
    """Rank sales by descending anomaly ``score``, adding a 1-based ``place`` and ``main_signal``.

    Each signal scores the log2 ratio of the most frequent bin's count to that of the sale's bin,
    within its peer group. The score is their sum, as in Goldstein and Dengel's histogram-based
    outlier score (HBOS, 2012), so a sale in the most frequent bin of every signal scores 0.
    """
    output_cols = (
        "order_id",
        "branch_id",
        "invoice",
        "dt",
        "unitprice",
        "quantity",
        "tax",
        "total",
    )
    signal_exprs = [
        f"bigint({sql}) AS {name}_{suffix}"
        for name, signal in SIGNALS.items()
        for suffix, sql in zip(("peers", "band"), signal)
    ]
    binned_sales = materialize(
        sales.withColumn("hour", utc_hour()).selectExpr(*output_cols, *signal_exprs)
    )

    observations = [(f"'{name}'", f"{name}_peers", f"{name}_band") for name in SIGNALS]
    bin_scores = materialize(
        stack_rows(binned_sales, ["signal", "peers", "band"], observations)
        .groupBy("signal", "peers", "band")
        .count()
        .withColumn(
            "bits", F.expr("log2(max(count) OVER (PARTITION BY signal, peers) / count)")
        )
    )
    for name in SIGNALS:
        alias_exprs = (
            f"{suffix} AS {name}_{suffix}" for suffix in ("peers", "band", "bits")
        )
        signal_scores = bin_scores.filter(f"signal = '{name}'").selectExpr(*alias_exprs)
        binned_sales = binned_sales.join(
            signal_scores, [f"{name}_peers", f"{name}_band"]
        )

    signal_structs = ", ".join(
        f"struct({name}_bits AS bits, '{name}' AS name)" for name in SIGNALS
    )
    scored_sales = binned_sales.selectExpr(
        *output_cols,
        f"{' + '.join(f'{name}_bits' for name in SIGNALS)} AS score",
        f"IF(score > 0, greatest({signal_structs}).name, NULL) AS main_signal",
    )
    return number_rows(scored_sales.orderBy(F.desc("score"), "order_id")).with_ids(
        "place", first=1
    )
