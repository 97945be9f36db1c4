"""Sources and sinks: table folders, topic tables, inbox files and JSON exports."""
