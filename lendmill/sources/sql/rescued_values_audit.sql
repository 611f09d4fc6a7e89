SELECT * EXCLUDE (data_type) FROM $misfit_values
