"""DataFrame-to-DataFrame operators: each takes and returns DataFrame plans and runs nothing itself, except the bounded size checks of small join sides."""
