"""Sources and sinks: landed feed tables, CSV and JSON landing files, the table store."""
