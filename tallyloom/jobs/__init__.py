"""Job entry points that take data locations and settings. Each is also a CLI subcommand."""
