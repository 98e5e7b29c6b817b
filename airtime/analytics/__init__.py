"""Analytics on hits, ratings and the minute fact table that supplement the published reports."""
