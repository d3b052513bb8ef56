"""Business codes and thresholds shared by event producers and reports."""

POLICY_ISSUED = "POLICY_ISSUED"
POLICY_RENEWED = "POLICY_RENEWED"
POLICY_LAPSED = "POLICY_LAPSED"
POLICY_SURRENDERED = "POLICY_SURRENDERED"
POLICY_CANCELLED = "POLICY_CANCELLED"
POLICY_TERMINATIONS = (POLICY_LAPSED, POLICY_SURRENDERED, POLICY_CANCELLED)
POLICY_CODES = (POLICY_ISSUED, POLICY_RENEWED, *POLICY_TERMINATIONS)

CLAIM_SUBMITTED = "CLAIM_SUBMITTED"
CLAIM_REVIEWING = "CLAIM_REVIEWING"
CLAIM_APPROVED = "CLAIM_APPROVED"
CLAIM_REJECTED = "CLAIM_REJECTED"
CLAIM_PAID = "CLAIM_PAID"
CLAIM_DECISIONS = (CLAIM_APPROVED, CLAIM_REJECTED)
CLAIM_CODES = (CLAIM_SUBMITTED, CLAIM_REVIEWING, *CLAIM_DECISIONS, CLAIM_PAID)

PREMIUM_DUE = "PREMIUM_DUE"
PREMIUM_PAID = "PREMIUM_PAID"
PREMIUM_OVERDUE = "PREMIUM_OVERDUE"
PREMIUM_GRACE_PERIOD = "PREMIUM_GRACE_PERIOD"
LAPSE_WARNING = "LAPSE_WARNING"
PREMIUM_CODES = (
    PREMIUM_DUE,
    PREMIUM_PAID,
    PREMIUM_OVERDUE,
    PREMIUM_GRACE_PERIOD,
    LAPSE_WARNING,
)

SALES_CHANNELS = ("AGENT", "BANCASSURANCE", "DIRECT", "DIGITAL")
PAYMENT_METHODS = ("AUTO_DEBIT", "CREDIT_CARD", "BANK_TRANSFER")

FRAUD_SUSPECTED = "FRAUD_SUSPECTED"
REJECTION_REASONS = (
    "PRE_EXISTING_CONDITION",
    "POLICY_LAPSED",
    FRAUD_SUSPECTED,
    "INCOMPLETE_DOCS",
)

# A premium this many days overdue puts its policy at risk of lapsing.
LAPSE_RISK_DAYS = 30

# A claim should be decided within this many days of its submission.
DECISION_DAYS = 30

# Customer tiers and their minimum annual premiums, highest first.
TIERS = (("PLATINUM", 500_000), ("GOLD", 200_000), ("SILVER", 50_000))
BASE_TIER = "STANDARD"
