"""Statistical models. Parameters are stored as tables, so they scale with the number of customers.

Predictive models are trained only on rows before a cutoff and score the rows at or after it.
"""
