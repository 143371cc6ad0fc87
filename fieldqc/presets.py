"""The project's own settings: column families, codes, texts and thresholds.

These are data, not logic. Operators take them as arguments so another
survey can pass its own.
"""

# Duration bounds in minutes: shorter or longer interviews are invalid.
DURATION_MIN, DURATION_MAX = 25, 120
# Near misses offered for re-inclusion: at least 20 and under 25 minutes.
REINCLUDE_MIN, REINCLUDE_MAX = 20, 25
# Valid interviews a site should not exceed.
SITE_TARGET = 4

# Codes enumerators type for "unknown" in integer answers.
SENTINELS = (999, 9999)
NULLED_SENTINEL = 999
# Key columns that may hold 999 without meaning "unknown".
KEY_COLUMNS = ("record_id", "export_index")

# Issue texts of the checks.
ISSUE_DUPLICATE_UUID = "Duplicate uuid"
ISSUE_DUPLICATE_VALUE = "Duplicate value"
ISSUE_SHARED_CONTACT = "Informant phone number used in another interview"
# Country code that numbers may be written with; without it they start with a 0.
PHONE_COUNTRY_CODE = "999"
ISSUE_FAR = "Far from the sample point without a reason"
ISSUE_DURATION = "Duration is lower or higher than the thresholds"
ISSUE_OTHER = "Recode other"
ISSUE_SENTINEL = "Possible value to be changed to NA"

# Issues and questions the team chose not to send to field officers.
SUPPRESSED_ISSUES = (ISSUE_SENTINEL, ISSUE_DURATION)
SUPPRESSED_QUESTIONS = ("consent",)

# Population answers screened for outliers.
POPULATION_COLUMNS = ("cccm_populationestimates_shelters", "cccm_populationestimates_families",
                      "cccm_populationestimates_individuals", "cccm_idps_arrived", "cccm_idps_departed")
# Variables left out of the whole-dataset outlier report.
OUTLIER_REPORT_EXCLUDE = ("water_sources_present", "duration_site_established_in_months")

# Columns removed before interview data is shared.
SENSITIVE_COLUMNS = ("audit", "audit_url")
# Columns about persons, removed before partners get the data, and variables retired since.
PERSONAL_COLUMNS = ("enum_name", "ki_name", "ki_contact", "referral_name", "referral_phone", "geopoint", "geopoint_latitude",
                    "geopoint_longitude", "geopoint_altitude", "geopoint_precision", "audit", "audit_url")
RETIRED_VARIABLES = ("deviceid", "reasons_why_far")

# Site codes of the outdated form: recorded that day in that region, and the codes that moved to a new list.
OUTDATED_DAY, OUTDATED_REGION = "2026-04-01", "Bari Coast"
MOVED_SITES = ("CCCM-SO0901-0000007",)
# Name fragments of columns that may hold personal data.
PII_PATTERNS = ("name", "contact", "phone", "geopoint")

# Travel-time bands: label codes, and lower bounds in minutes.
BAND_COLUMNS = ("nfi_access_distance_min_male", "nfi_access_distance_min_fem",
                "foodsecurity_access_distance_min")
BAND_CODES = {"1530": "15_30", "3160": "31_60"}
BAND_MINUTES = {"less_15": 0, "1530": 15, "3160": 31, "more_60": 60}
BAND_UNKNOWN_DAILY = 999
# Referral answers by their first letter.
REFERRAL_CODES = {"y": "Yes", "n": "No"}

# Shelter-type shares: all seven, and the six the exact normalisation uses.
SHELTER_SHARES = ("sleeping_open", "make_shift", "tent", "solid_apartment", "unfinished", "buul",
                  "other_sleeping")
SHELTER_SHARES_EXACT = SHELTER_SHARES[:6]
# Shelter questions whose corrected values should add up to 100.
SHELTER_QUESTIONS = SHELTER_SHARES

# Age and sex groups rescaled to the reported number of individuals.
AGE_SEX_GROUPS = ("number_of_boys_5", "number_of_boys_18", "number_of_men", "number_of_male_elders",
                  "number_of_girls_5", "number_of_girls_18", "number_of_women", "number_of_women_elders")
# People per family outside [3, 8] are implausible; such counts become families x 5.4.
RATIO_LOW, RATIO_HIGH, PEOPLE_PER_FAMILY = 3, 8, 5.4

# Multi-select questions with 0/1 choice columns.
MULTISELECT_PARENTS = ("water_treatment_methods", "education_facilities")
CHOICE_SEP = "__"

# Questions that say where an interview took place; results are given by them, not for them.
PLACE_QUESTIONS = ("localisation_region", "district_name", "idp_code")

# Items of the "no items" scale.
ITEM_COLUMNS = ("blanket", "sleeping_mat", "plastic_sheet", "kitchen_utensils", "solar_lamp", "jerrican",
                "proporting_secure_lock")
# Water treatment choices other than "do not treat".
TREATMENT_OTHER_CHOICES = ("boiling", "cloth_filter", "other_filter", "aquatabs", "dnk", "other")
WATER_GROUPS = ("men", "women", "boys", "girls")
HEALTH_SEXES = ("male", "female")

# Spatial checks: GPS precision and distance to the sample point, in metres.
GPS_PRECISION_LIMIT = 50
SITE_DISTANCE_LIMIT = 500
VERDICT_OK = "OK"
VERDICT_DISTRICT = "Point outside sampled district"
VERDICT_PRECISION = "GPS precision above 50 m"
VERDICT_DISTANCE = "Too far from sample point"

# Officer placeholder when a site has no responsible officer.
NO_OFFICER = "No_FO"
# Collection start and the study label of the contact register.
COLLECTION_START = "2026-03-02"
STUDY = "round_8"
# Regions covered by the coverage filter example, and the previous export's cut-off.
COVERAGE_REGIONS = ("Bari Coast", "Juba Delta")
PREVIOUS_EXPORT_CUTOFF = "2026-04-15 00:00:00"

# Near-identical interviews differ in at most this many answers.
SOFT_DUPLICATE_THRESHOLD = 7
UNKNOWN_ANSWER = "dnk"
