"""Reports and chart data for repairs, incomes, aid and wait times."""
