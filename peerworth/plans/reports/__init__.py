"""Reports for analysts: coverage, screens, company sheets and leaderboards."""
