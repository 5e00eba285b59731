"""Jobs that compose the operators into the utility's reports, and the tables they write."""
