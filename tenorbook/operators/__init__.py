"""Portfolio analyses implemented as DataFrame transformations.

Operators use these naming conventions:

* `contracts`: cleaned contracts, one row per contract, with the columns added by `with_contract_calendar`.
* `payments`: cleaned payments, one row per payment.
* `accounts`: contracts joined with their payment history.
* `ledger`: one row per financed contract and month; `streaks` is a ledger with missed-payment streaks.
* `by`: the grouping columns, which can be any contract columns. Rows with a null grouping key are
  excluded unless the operator documents otherwise.
"""
