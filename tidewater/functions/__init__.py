"""Column builders: parsing of sensor lines, report and alert text."""
