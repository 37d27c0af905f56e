"""Create, reload, clean, cluster and export stored tables."""
