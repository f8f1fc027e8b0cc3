"""CRM code mappings and the prefix that distinguishes ERP ids from CRM customer numbers."""

# Mappings from CRM codes to warehouse display labels.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Prefix on customer numbers in the ERP demographics feed.
DEMOGRAPHICS_PREFIX = "NAS"
