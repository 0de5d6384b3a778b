"""Read-only reports on plan impact, run history and lake usage."""
