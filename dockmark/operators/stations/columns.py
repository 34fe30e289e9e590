"""Column names for station readings.

The feed is in Spanish: ``barrio`` is the district, ``estado`` the status (``libre`` or
``ocupado``), ``slots_libres`` the free dock count and ``disponibilidad_media`` its mean.
"""

PAYLOAD_COLUMNS = ("id", "barrio", "estado", "slots_libres")
LINEAGE_COLUMNS = ("extraction_date", "_ingest_ts", "_source_file", "_batch_id")
STANDARD_COLUMNS = (*PAYLOAD_COLUMNS, *LINEAGE_COLUMNS, "ingest_date")

# Deduplication key: one reading per station and snapshot date.
KEY_COLUMNS = ("id", "extraction_date")

# Position of a reading in its source file, used as a tiebreaker for duplicate keys.
POSITION_COLUMN = "_position"

# Map of the fields that are not in the standard schema.
EXTRA_FIELDS_COLUMN = "_extra"

REASON_COLUMN = "_quarantine_reason"
