"""Flow table maintenance for efficient reads: data layout, compaction, format conversion and retention."""
