"""Table-backed tracking of training runs, model artifacts and registered model versions."""
