"""Sources and sinks: tables, stored text files and text folders."""
