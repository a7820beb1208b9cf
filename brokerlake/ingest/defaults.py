"""Register-specific defaults for the ingestion jobs."""

# The directory's profile type for individual agents.
AGENT_PROFILE_TYPE = 2

# Inclusive range of mobile numbers used for contact matching.
MOBILE_RANGE = (81034300, 98999999)
