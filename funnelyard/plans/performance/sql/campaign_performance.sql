FROM plan_performance
