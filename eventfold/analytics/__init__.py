"""Analytics across event types and days: activity, revenue, cohorts, sessions, paths, identity."""
