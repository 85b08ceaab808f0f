"""Data quality: validation rules, batch validation, flags, profiling and checks. Violations never cause rows to be dropped."""
