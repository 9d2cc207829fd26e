"""Jobs of the lake and one entry function per published query."""
