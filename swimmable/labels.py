"""Labels and key columns shared by the input and output tables."""

# Seasons. Small streams use the winter limit in summer, under a separate label.
PRIMARY = "PRIMARY"
SECONDARY = "SECONDARY"
SMALL_WATERSHED = "SECONDARY_WS"

# Site types, including the legacy lake label from earlier cycles.
STREAM = "River/Stream"
LAKE = "Lake/Reservoir"
OLD_LAKE = "LAKES"

# Values of the outstanding resource water (ORW) flag.
OUTSTANDING = "Y"
ORDINARY = "N"

# Verdicts. UNASSESSED means enough samples but no applicable limit; NONE means no verdict.
ATTAIN = "ATTAIN"
FAIL = "FAIL"
UNASSESSED = "UNASSESSED"
NONE = "NONE"

# Assessment methods.
INDIVIDUAL_SAMPLE = "IS"
GEOMETRIC_MEAN = "GM"

# A pairing is the grain of an assessment: assessment unit, season, site type and ORW flag.
PAIRING = ("au", "season", "site_type", "orw")
VERDICT_KEY = (*PAIRING, "method")
