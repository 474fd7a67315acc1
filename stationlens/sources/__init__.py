"""Readers and writers: the declared-schema table readers, the CSV export reader with its
quarantine, single-file report writers and the live-feed file delivery."""
