"""Generate source definitions from the onboarding spreadsheets filled in by source owners."""
