"""Market, agency and agent reports.

Reports pre-aggregate the fact table per agent before joining agent details. This limits skew, as
each agent's row count is then bounded by the number of locations and periods.
"""
