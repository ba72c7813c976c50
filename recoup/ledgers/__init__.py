"""Core ledgers used by downstream modules: roster, upgrades, deals, ads and top-ups."""
