"""Reading landed tables and raw files; writing job outputs."""

from fieldqc.sources.tables import SurveyTables, broadcast_bounded, read_table

__all__ = ["SurveyTables", "broadcast_bounded", "read_table"]
