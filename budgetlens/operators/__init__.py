"""DataFrame operators of the budget-versus-actual report."""
