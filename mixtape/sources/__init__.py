"""Sources and sinks: slice files, landed tables, stored assets, published copies."""
