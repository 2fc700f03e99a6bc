"""Jobs that write to stores: source loads, star schema refreshes and report publishing."""
