"""Analyst plans over summaries: detections, reports, and the runnable jobs behind them."""
