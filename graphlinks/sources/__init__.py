"""Reading landed inputs and tables; writing rankings, reports and predictions."""
