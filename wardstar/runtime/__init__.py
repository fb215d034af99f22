"""What jobs need from the cluster: a session, concurrent actions, files and scratch space."""
