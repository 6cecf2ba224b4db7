"""Company comparisons for an acquisition review."""

from pyspark.sql import DataFrame, SparkSession

from tenorbook.book import LoanBook
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.operators import benchmarks, collection
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.collection import COLLECTION_RATE_TREND_SQL
from tenorbook.plans.delinquency import PAR_TREND_SQL
from tenorbook.plans.first_payment import FPD_RATE_TREND_SQL
from tenorbook.plans.sql_fragments import BOOK_CTES, AS_OF_MONTH_SQL, ratio
from tenorbook.plans.valuation import (
    PORTFOLIO_VALUE_BY_COMPANY_SQL,
    portfolio_value_by_company,
)
from tenorbook.plans.write_offs import WRITE_OFF_RATE_SQL


def company_benchmark(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare an acquisition target's monthly collection and repayment rates with a peer's."""
    ledger = LoanBook(spark, data_dir, options).ledger(options.year_end)
    trend = collection.repayment_rate(
        collection.collection_rate(ledger, through=options.year_end)
    )
    metrics = ("collection_rate", "repayment_rate")
    return cast_decimals_to_double(
        benchmarks.company_benchmark(trend, metrics, options.target, options.peer)
    )


COMPANY_BENCHMARK_SQL = f"""
WITH rates AS (
    FROM ({COLLECTION_RATE_TREND_SQL}) UNPIVOT INCLUDE NULLS (value FOR metric IN (collection_rate, repayment_rate))
)
SELECT *, round(target_value - peer_value, 2) AS difference
FROM (SELECT metric, month, value AS target_value FROM rates WHERE company = '{DEFAULT_OPTIONS.target}')
FULL JOIN (SELECT metric, month, value AS peer_value FROM rates WHERE company = '{DEFAULT_OPTIONS.peer}') USING (metric, month)
"""


def mix_adjusted_benchmark(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Decompose the target-peer collection rate gap into mix (country and product) and performance effects."""
    ledger = LoanBook(spark, data_dir, options).ledger(options.as_of)
    return benchmarks.mix_adjusted_gap(ledger, options.target, options.peer)


MIX_ADJUSTED_BENCHMARK_SQL = f"""{BOOK_CTES}, segments AS (
    SELECT company, country, product_family, sum(due)::DOUBLE AS due, 100 * {ratio("sum(paid)", "sum(due)")} AS rate
    FROM past
    GROUP BY company, country, product_family
    HAVING sum(due) > 0
)
SELECT country, product_family, target.due / sum(target.due) OVER () AS target_weight,
    peer.due / sum(peer.due) OVER () AS peer_weight, target.rate AS target_rate, peer.rate AS peer_rate,
    (target_weight - peer_weight) * peer_rate AS mix_effect,
    target_weight * (target_rate - peer_rate) AS rate_effect
FROM segments target JOIN segments peer USING (country, product_family)
WHERE target.company = '{DEFAULT_OPTIONS.target}' AND peer.company = '{DEFAULT_OPTIONS.peer}'
"""


def raked_peer_weights(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute raking weights that match the peer's contracts to the target's customer and product mix."""
    return benchmarks.peer_weights(
        LoanBook(spark, data_dir, options).contracts, options.target, options.peer
    )


def company_scorecard(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row per company with its key credit metrics and portfolio value, ranked by repayment rate."""
    book = LoanBook(spark, data_dir, options)
    valuations = portfolio_value_by_company(spark, data_dir, options)
    return cast_decimals_to_double(
        benchmarks.scorecard(
            book.streaks(options.as_of), book.payments, valuations, options.as_of
        )
    )


COMPANY_SCORECARD_SQL = f"""
SELECT company, collection_rate, repayment_rate,
    100 * {ratio("total_par - par.current", "total_par")} AS at_risk_pct, write_off_rate, fpd_rate,
    coalesce(value, 0) AS portfolio_value,
    CASE WHEN repayment_rate IS NOT NULL THEN rank() OVER (ORDER BY repayment_rate DESC NULLS LAST)::INT END
        AS repayment_rank
FROM ({COLLECTION_RATE_TREND_SQL})
LEFT JOIN ({PAR_TREND_SQL}) par USING (company, month)
LEFT JOIN ({WRITE_OFF_RATE_SQL}) USING (company, month)
LEFT JOIN ({PORTFOLIO_VALUE_BY_COMPANY_SQL}) USING (company)
LEFT JOIN (
    SELECT company, 100 * {ratio("sum(fpd_count)", "sum(contracts)")} AS fpd_rate
    FROM ({FPD_RATE_TREND_SQL})
    WHERE fpd_month <= {AS_OF_MONTH_SQL}
    GROUP BY company
) USING (company)
WHERE month = {AS_OF_MONTH_SQL}
"""
