"""Writing outputs: named targets, save modes, writer options, single files."""
