"""Query plans: named jobs over the input tables, the nested report and its exports."""
