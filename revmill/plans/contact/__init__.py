"""Contact coverage, time to contact and channel usage across all call, chat and email history."""
