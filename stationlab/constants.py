"""Fixed values of the station data model."""

# The five core elements of the daily observations.
CORE_ELEMENTS = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")

# The two temperature elements.
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")

# Quality-flag letters that mark an observation as failing a check.
QUALITY_FLAGS = ("D", "G", "I", "K", "L", "M", "N", "O", "R", "S", "T", "W", "X", "Z")

# Earth radius used by the great-circle distance, in kilometres.
EARTH_RADIUS_KM = 6373.0

# Country used by the single-country reports unless a caller picks another.
DEFAULT_COUNTRY = "NZ"

# Unanchored station-id pattern of the regex-based country extract:
# N, Z, one capital letter, one digit.
NZ_ID_PATTERN = "NZ[A-Z][0-9]"

# Rows kept by the development sample.
SAMPLE_ROWS = 1000

# Number of equal-width colour classes of the rainfall map.
RAINFALL_CLASSES = 9
