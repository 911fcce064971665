"""Sources and sinks: landed tables, CSV, JSON pages, XML, workbooks, archives and versioned stores."""
