"""Outputs: result tables, the audit trail, and the storage backends that perform deletes."""
