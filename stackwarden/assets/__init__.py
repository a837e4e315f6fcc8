"""File store audits."""
