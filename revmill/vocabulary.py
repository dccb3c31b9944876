"""Labels that the CRM and billing systems write, and that reports must match."""

# Products. Private leads are valued by account profit, all others by their opportunities.
PRIVATE_PRODUCT = "product_a"
CLOUD_PRODUCT = "product_b"
SIM_PRODUCT = "product_c"

# Lead statuses, owners, sources and countries that need special handling.
NEW = "New"
CONVERTED = "Converted"
UNASSIGNED = "unassigned"
SELF_SERVICE_SOURCE = "Internet Site"
UNKNOWN_COUNTRIES = ("0", "")

# Values that identify a lead as a test record.
TEST_LEAD_ID = "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx"
TEST_STATUS = "Invalid_test"
TEST_WORD = "test"

# Interactions: the tag prefix of lead traffic, types, call outcomes and channel names.
LEAD_TAG_PREFIX = "lead - "
CALL = "call"
CHAT = "omni_channel"
EMAIL = "email"
INBOUND = "inbound"
OUTBOUND = "outbound"
ANSWERED = "answered"
NOT_ANSWERED = "not_answered"
CHANNELS = {CALL: "Phone", CHAT: "WhatsApp", EMAIL: "Email"}
UNKNOWN_CHANNEL = "Unknown"

# Opportunities: the line type for recurring revenue, and the closed states.
VALUED_LINE_TYPE = "features"
WON_STATES = ("SetupEnded", "Support_Sale")
FAILED_STATE = "Failed"

# Billing: the status of a churned customer's last invoice, the refund line, and the department
# whose sales count from the first invoice.
FINAL_BILL = "FINAL BILL"
REFUND_FEATURE = "credit"
SUPPORT_DEPARTMENT = "Support"

# The sources unioned into the sales ledger.
CLOUD_LEDGER = "cloud"
SIM_LEDGER = "sim"
GENERAL_LEDGER = "general"

# Task stages, in board order.
STAGES = ("Backlog", "Planned", "Doing", "Review", "Done")

# Placeholders for missing text in reports.
BLANK = "Blank"
NO_MEDIA = "NoMedia"
NONE = "None"
