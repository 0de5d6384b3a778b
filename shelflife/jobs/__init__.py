"""Jobs with side effects: they delete, archive or restore data and record an audit trail."""
