"""Sources and sinks: topics, archives, word lists, count tables and the keyword registry."""
