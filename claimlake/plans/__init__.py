"""End-to-end jobs built from the operators: validate, curate, daily runs, warehouse loads."""
