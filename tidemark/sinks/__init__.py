"""Writers: message bus, relational tables, key-value stores, search indexes
and labelled text reports. Each sends from the executors, one client per
partition; nothing is collected to the driver."""
