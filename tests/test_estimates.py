"""Compare sketch-based and sample-based estimates with exact results."""

import numpy as np
import pytest

from tenorbook import LoanBook
from tenorbook.operators import estimates
from tenorbook.plans.catalog import QUERIES
from tests.comparing import assert_same_table, run_book_sql, sorted_rows

CONTRACT_TOTALS_SQL = """SELECT company, product_family, sum(due)::DOUBLE AS owed, sum(paid)::DOUBLE AS repaid
FROM past GROUP BY contract_id, company, product_family HAVING sum(due) > 0"""


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_payers_are_within_five_percent(spark, data_dir):
    payers = run_book_sql(
        """SELECT company, month, year(month) * 12 + month(month) AS number, contract_id
        FROM payments JOIN contracts USING (contract_id) WHERE amount > 0""",
        data_dir,
    ).dropna()
    actual = sorted_rows(QUERIES["approx_paying_contracts"](spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        set(zip(payers.company, payers.month, strict=True))
    )
    payers_by_company = dict(list(payers.groupby("company")))
    for company, month, *approx_counts in actual:
        company_payers = payers_by_company[company]
        months_ago = month.year * 12 + month.month - company_payers.number
        exact_counts = [
            company_payers.contract_id[months_ago.between(0, lookback)].nunique()
            for lookback in (0, 11, np.inf)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = run_book_sql(CONTRACT_TOTALS_SQL, data_dir).groupby(
        ["company", "product_family"]
    )
    actual = sorted_rows(QUERIES["approx_repayment_quantiles"](spark, data_dir))
    assert [row[:3] for row in actual] == [(*key, len(group)) for key, group in groups]
    for company, family, _, *quantiles in actual:
        rates = groups.get_group((company, family)).eval("100 * repaid / owed")
        for probability, estimate in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            assert (rates < estimate - 1e-6).mean() <= probability + 0.01
            assert (rates <= estimate + 1e-6).mean() >= probability - 0.01


def test_bootstrap_standard_error_matches_ratio_estimator_formula(spark, data_dir):
    companies = run_book_sql(CONTRACT_TOTALS_SQL, data_dir).groupby("company")
    actual = sorted_rows(QUERIES["collection_rate_interval"](spark, data_dir))
    assert [row[:2] for row in actual] == list(companies.size().items())
    for company, num_contracts, rate, std_error, lower, upper in actual:
        totals = companies.get_group(company)
        assert rate == pytest.approx(totals.repaid.sum() / totals.owed.sum())
        if num_contracts >= 50:
            assert lower < rate < upper
            assert std_error == pytest.approx(
                np.linalg.norm(totals.repaid - rate * totals.owed) / totals.owed.sum(),
                rel=0.25,
            )


def test_audit_sample_draws_up_to_25_per_stratum_uniformly(spark, data_dir):
    population = run_book_sql(
        """SELECT contract_id, company, product_family, count(*) OVER stratum AS size,
            (row_number() OVER (stratum ORDER BY contract_id) - 0.5e0) / size AS position
        FROM financed WINDOW stratum AS (PARTITION BY company, product_family)""",
        data_dir,
    )
    sample = (
        QUERIES["audit_sample"](spark, data_dir)
        .toPandas()
        .merge(population, how="left")
    )
    strata = sample.groupby(["company", "product_family"], dropna=False)
    assert sample.contract_id.is_unique
    assert (sample.stratum_size == sample["size"]).all()
    assert (strata.size() == strata["size"].max().clip(upper=25)).all()
    assert sample.weight.sum() == pytest.approx(len(population))
    assert sample.position.mean() == pytest.approx(0.5, abs=0.05)


def test_sampling_depends_on_seed_not_partitioning(spark, awkward_dir):
    book = LoanBook(spark, awkward_dir)
    sample = sorted_rows(estimates.audit_sample(book.contracts))
    assert sorted_rows(estimates.audit_sample(book.contracts.repartition(7))) == sample
    assert sorted_rows(estimates.audit_sample(book.contracts, seed=1)) != sample
    ledger = book.ledger()
    assert_same_table(
        estimates.bootstrap_collection_interval(ledger.repartition(7)),
        estimates.bootstrap_collection_interval(ledger),
    )
