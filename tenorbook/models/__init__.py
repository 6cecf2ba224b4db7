"""Models trained on the loan portfolio: default risk, collection forecasts, payer segments and provisions."""
