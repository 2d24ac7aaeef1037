"""Sources: the delivery manifest, workbook lines and CSV exports."""
