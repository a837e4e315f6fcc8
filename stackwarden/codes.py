"""Numeric codes stored in the catalog and their display names."""

from enum import IntEnum


class ResourceType(IntEnum):
    """Resource type codes. IDs are only unique per type, so a resource's key is (type, ID)."""

    BITSTREAM = 0
    BUNDLE = 1
    ITEM = 2
    COLLECTION = 3
    COMMUNITY = 4
    SITE = 5
    GROUP = 6
    EPERSON = 7

    @property
    def id_column(self) -> str:
        """The name of this type's ID column in the catalog tables."""
        return (
            "eperson_group_id"
            if self is ResourceType.GROUP
            else f"{self.name.lower()}_id"
        )


# Catalog table for each resource type. SITE has no table.
RESOURCE_TABLES = {
    ResourceType.BITSTREAM: "bitstream",
    ResourceType.BUNDLE: "bundle",
    ResourceType.ITEM: "item",
    ResourceType.COLLECTION: "collection",
    ResourceType.COMMUNITY: "community",
    ResourceType.GROUP: "epersongroup",
    ResourceType.EPERSON: "eperson",
}

RESOURCE_TYPE_NAMES = {member.value: member.name for member in ResourceType}

# Permissions that a policy can grant to a group, keyed by action_id.
ACTION_NAMES = {
    0: "READ",
    1: "WRITE",
    2: "OBSOLETE (DELETE)",
    3: "ADD",
    4: "REMOVE",
    5: "WORKFLOW_STEP_1",
    6: "WORKFLOW_STEP_2",
    7: "WORKFLOW_STEP_3",
    8: "WORKFLOW_ABORT",
    9: "DEFAULT_BITSTREAM_READ",
    10: "DEFAULT_ITEM_READ",
    11: "ADMIN",
}
READ_ACTION = 0

# Preservation support levels for file formats, keyed by support_level.
SUPPORT_LEVEL_NAMES = {0: "Unknown", 1: "Known", 2: "Supported"}
FULLY_SUPPORTED = 2
