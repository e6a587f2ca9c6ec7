"""The retail job: cleaned tables, reports, profiles and publishing."""
