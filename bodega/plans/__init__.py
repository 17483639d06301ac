"""End-to-end jobs: the returns load, its audits and summaries, and the sales and calls reports."""
