"""Machine learning models trained on messages.

Predictive models train on all data before the table's last hour and return predictions for that holdout hour, so
every run can be evaluated against actual outcomes.
"""
