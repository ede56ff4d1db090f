"""DataFrame transformations, from raw ingested records to final reports."""
