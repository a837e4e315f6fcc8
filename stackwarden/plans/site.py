"""Default settings for the sample site. Each can be overridden through job options."""

from datetime import datetime
from types import MappingProxyType

# Export timestamp of the sample tables. The CLI uses the current time instead.
AS_OF = datetime(2025, 1, 20)

EXPORTED_COLLECTION = "990001/2"
FUNDER_COLLECTION = "Funded Research"
AUDITED_GROUP = "Administrator"
PUBLIC_GROUP = "Anonymous"
LEGACY_YEAR = "2023"

DISK_THRESHOLD = 80
MOUNT_THRESHOLDS = """
# mount  percent
/var     70
/opt     90
"""

PROGRAM = "java"
DATABASE_ADDRESS = "10.2.3.4"
CONNECTION_LIMIT = 65
EXPECTED_CONNECTIONS = 55
# Expected database connections from the handle server and one other application.
OTHER_CONNECTIONS = (3, 9)
# The database server's maximum connection count, and the threshold for risk of exhausting it.
CONNECTION_CEILING = 97
CONNECTION_RISK_MARK = 92
BASELINE_UNTIL = datetime(2025, 1, 6)

RECIPIENTS = MappingProxyType(
    {
        "disk": "ops@example.org",
        "connections": "dba@example.org",
        "url": "web@example.org",
    }
)
